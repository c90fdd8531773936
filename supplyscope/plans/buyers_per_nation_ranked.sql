SELECT c_nationkey, COUNT(*) AS buyer_count
FROM buyer
GROUP BY c_nationkey
ORDER BY 2 DESC, 1
