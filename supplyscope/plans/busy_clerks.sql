SELECT o_clerk, COUNT(*) AS order_count
FROM purchase
GROUP BY o_clerk
HAVING COUNT(*) > 10
ORDER BY order_count DESC, o_clerk
