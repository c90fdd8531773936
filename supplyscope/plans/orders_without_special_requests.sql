SELECT o_orderstatus, COUNT(*) AS order_count
FROM purchase
WHERE o_comment NOT LIKE '%special%requests%'
GROUP BY o_orderstatus
ORDER BY o_orderstatus
