WITH orders AS (
    SELECT DISTINCT o_orderkey, o_custkey IN (SELECT c_custkey FROM buyer) AS linked FROM purchase
), lines AS (
    SELECT DISTINCT * FROM purchase_line
)
SELECT 'purchase' AS table_name, o_orderkey AS order_key, 0 AS line_number, 'no buyer' AS reason FROM orders WHERE NOT linked
UNION ALL
SELECT 'purchase_line', l_orderkey, l_linenumber, CASE
        WHEN linked IS NULL THEN 'no order'
        WHEN NOT linked THEN 'order rejected'
        WHEN l_partkey NOT IN (SELECT p_partkey FROM product) THEN 'no product'
        WHEN l_suppkey IS NULL OR l_suppkey NOT IN (SELECT s_suppkey FROM provider) THEN 'no provider'
        ELSE 'no offer'
    END
FROM lines LEFT JOIN orders ON o_orderkey = l_orderkey
WHERE linked IS NOT TRUE
    OR l_suppkey IS NULL
    OR l_partkey NOT IN (SELECT p_partkey FROM product)
    OR l_suppkey NOT IN (SELECT s_suppkey FROM provider)
    OR (l_partkey, l_suppkey) NOT IN (SELECT (ps_partkey, ps_suppkey) FROM offer)
