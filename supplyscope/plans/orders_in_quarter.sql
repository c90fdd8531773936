SELECT o_orderpriority, COUNT(*) AS order_count
FROM purchase
WHERE o_orderdate >= DATE '1995-01-01'
  AND o_orderdate < CAST(DATE '1995-01-01' + INTERVAL 3 MONTH AS DATE)
GROUP BY o_orderpriority
ORDER BY o_orderpriority NULLS LAST
