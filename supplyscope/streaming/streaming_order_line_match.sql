SELECT COALESCE(l_orderkey, o_orderkey) AS order_key,
       COALESCE(l_linenumber, 0) AS line_number,
       CASE WHEN o_orderkey IS NULL THEN 'no order' WHEN l_orderkey IS NULL THEN 'no line' ELSE 'matched' END AS status,
       o_custkey, o_orderdate,
       CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(38,4)) AS revenue
FROM (SELECT DISTINCT * FROM purchase_line) lines
FULL JOIN (SELECT DISTINCT * FROM purchase) orders ON l_orderkey = o_orderkey
