SELECT o_orderstatus, o_orderpriority, CAST(EXTRACT(year FROM o_orderdate) AS INTEGER) AS o_year,
       COUNT(*) AS order_count, CAST(SUM(o_totalprice) AS DECIMAL(25,2)) AS total_price
FROM purchase
GROUP BY o_orderstatus, o_orderpriority, o_year
ORDER BY o_orderstatus, o_orderpriority NULLS LAST, o_year
