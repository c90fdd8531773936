SELECT l_linestatus, COUNT(*) AS line_count, COUNT(l_discount) AS discounted_count
FROM purchase_line
GROUP BY l_linestatus
ORDER BY l_linestatus
