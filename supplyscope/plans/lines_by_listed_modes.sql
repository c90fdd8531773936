SELECT l_shipmode, COUNT(*) AS line_count
FROM purchase_line
WHERE l_shipmode IN ('MAIL', 'SHIP', 'AIR')
GROUP BY l_shipmode
ORDER BY l_shipmode
