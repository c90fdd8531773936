WITH {facts}SELECT c_name AS customer_name, nation, region
FROM place JOIN buyer ON c_nationkey = place_key
WHERE region IS NOT NULL
ORDER BY 1
