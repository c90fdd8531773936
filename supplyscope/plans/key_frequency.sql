SELECT c_custkey, COUNT(c_custkey) AS "count"
FROM buyer
GROUP BY c_custkey
ORDER BY "count" DESC, c_custkey NULLS LAST
