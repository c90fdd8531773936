WITH volume AS (
    SELECT l_orderkey, sum(l_quantity) AS units FROM purchase_line GROUP BY 1
)
SELECT c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice, CAST(sum(units) AS DECIMAL(25,2)) AS total_quantity
FROM volume
JOIN purchase ON o_orderkey = l_orderkey
JOIN buyer ON c_custkey = o_custkey
WHERE units > 300
GROUP BY ALL
