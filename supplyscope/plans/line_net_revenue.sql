SELECT l_orderkey, l_linenumber, CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(32,4)) AS revenue
FROM purchase_line
