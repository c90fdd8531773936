SELECT c_nationkey, COUNT(c_nationkey) AS "count"
FROM buyer
GROUP BY c_nationkey
ORDER BY "count" DESC, c_nationkey NULLS LAST
