SELECT c_custkey AS buyer_key, c_name AS buyer_name, c_phone AS phone
FROM buyer
