SELECT * FROM buyer
