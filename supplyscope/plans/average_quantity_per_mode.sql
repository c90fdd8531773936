SELECT l_shipmode, CAST(SUM(l_quantity) AS DOUBLE) / COUNT(l_quantity) AS avg_quantity
FROM purchase_line
GROUP BY l_shipmode
ORDER BY l_shipmode
