SELECT band, COUNT(*) AS line_count
FROM (
    SELECT CASE WHEN l_discount >= 0.08 THEN 'high' WHEN l_discount >= 0.04 THEN 'medium' ELSE 'low' END AS band
    FROM purchase_line
) banded
GROUP BY band
ORDER BY band
