SELECT c_nationkey, MIN(o_orderdate) AS first_order
FROM purchase JOIN buyer ON o_custkey = c_custkey
GROUP BY c_nationkey
ORDER BY c_nationkey
