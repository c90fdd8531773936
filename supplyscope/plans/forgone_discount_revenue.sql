SELECT CAST(year(l_shipdate) AS INTEGER) AS ship_year, sum(l_extendedprice * l_discount) AS forgone_revenue
FROM purchase_line
WHERE l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24
GROUP BY 1
