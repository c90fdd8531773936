SELECT substring(c_phone, 1, 2) AS cntrycode, COUNT(*) AS buyer_count
FROM buyer
GROUP BY cntrycode
ORDER BY cntrycode NULLS LAST
