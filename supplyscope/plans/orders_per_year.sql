SELECT CAST(EXTRACT(year FROM o_orderdate) AS INTEGER) AS o_year, COUNT(*) AS order_count
FROM purchase
GROUP BY o_year
ORDER BY o_year
