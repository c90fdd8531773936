SELECT CAST(EXTRACT(year FROM l_shipdate) AS INTEGER) AS l_year, CAST(SUM(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS revenue
FROM purchase_line
GROUP BY l_year
ORDER BY l_year
