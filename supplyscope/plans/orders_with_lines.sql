SELECT *
FROM purchase
WHERE EXISTS (SELECT * FROM purchase_line WHERE l_orderkey = o_orderkey)
