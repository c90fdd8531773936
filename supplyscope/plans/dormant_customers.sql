WITH listed AS (
    SELECT c_phone[:2] AS cntrycode, c_custkey, c_acctbal,
        sum(c_acctbal) FILTER (c_acctbal > 0) OVER () AS total, count(*) FILTER (c_acctbal > 0) OVER () AS holders
    FROM buyer
    WHERE c_phone[:2] IN ('13', '31', '23', '29', '30', '18', '17')
)
SELECT cntrycode, count(*) AS numcust, CAST(sum(c_acctbal) AS DECIMAL(25,2)) AS totacctbal
FROM listed ANTI JOIN purchase ON o_custkey = c_custkey
WHERE c_acctbal * holders > total
GROUP BY 1
