SELECT l_shipmode, CAST(SUM(ps_supplycost * l_quantity) AS DECIMAL(38,4)) AS supply_cost
FROM purchase_line
JOIN offer ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
GROUP BY l_shipmode
ORDER BY l_shipmode
