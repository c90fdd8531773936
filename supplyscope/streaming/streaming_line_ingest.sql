SELECT DISTINCT *
FROM purchase_line
