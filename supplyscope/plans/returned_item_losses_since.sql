WITH latest AS (
    SELECT max(o_orderdate) AS last_day FROM purchase
), periods AS (
    SELECT CAST(last_day - to_months(3 * (k + 1)) + INTERVAL 1 DAY AS DATE) AS period_start, CAST(last_day - to_months(3 * k) AS DATE) AS period_end
    FROM latest, (SELECT CAST(range AS INTEGER) AS k FROM range(400))
)
SELECT period_start, period_end, c_custkey, c_name, sum(l_extendedprice * (1 - l_discount)) AS revenue,
    c_acctbal, n_name, c_address, c_phone, c_comment
FROM purchase_line
JOIN purchase ON o_orderkey = l_orderkey
JOIN buyer ON c_custkey = o_custkey
JOIN geo_nation ON n_nationkey = c_nationkey
JOIN periods ON o_orderdate BETWEEN period_start AND period_end
WHERE l_returnflag = 'R'
GROUP BY ALL
