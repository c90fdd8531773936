SELECT o_orderpriority, COUNT(*) AS order_count
FROM purchase
WHERE o_totalprice * (SELECT COUNT(o_totalprice) FROM purchase) > (SELECT SUM(o_totalprice) FROM purchase)
GROUP BY o_orderpriority
ORDER BY o_orderpriority NULLS LAST
