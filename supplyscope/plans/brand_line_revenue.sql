SELECT p_brand, COUNT(*) AS line_count, CAST(SUM(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS revenue
FROM purchase_line JOIN product ON l_partkey = p_partkey
GROUP BY p_brand
ORDER BY p_brand
