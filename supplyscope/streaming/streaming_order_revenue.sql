SELECT l_orderkey,
       CAST(SUM(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS revenue,
       COUNT(*) AS line_count
FROM (SELECT DISTINCT * FROM purchase_line) lines
GROUP BY l_orderkey
