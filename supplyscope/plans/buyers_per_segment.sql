SELECT c_mktsegment, COUNT(*) AS buyer_count
FROM buyer
GROUP BY 1
ORDER BY 1
