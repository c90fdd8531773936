SELECT l_shipmode, count(*) AS line_count
FROM purchase_line
WHERE l_suppkey IS NOT NULL AND l_orderkey IN (
    SELECT l_orderkey FROM purchase_line GROUP BY 1 HAVING count(DISTINCT l_suppkey) > 1
)
GROUP BY 1
