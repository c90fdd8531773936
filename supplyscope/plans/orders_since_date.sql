SELECT o_orderstatus, COUNT(*) AS order_count
FROM purchase
WHERE o_orderdate >= DATE '1997-01-01'
GROUP BY o_orderstatus
ORDER BY o_orderstatus
