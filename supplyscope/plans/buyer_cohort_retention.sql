WITH months AS (
    SELECT DISTINCT o_custkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS active_month
    FROM purchase SEMI JOIN buyer ON c_custkey = o_custkey
), cohorts AS (
    SELECT *, min(active_month) OVER (PARTITION BY o_custkey) AS cohort_month FROM months
)
SELECT cohort_month, CAST(datediff('month', cohort_month, active_month) AS INTEGER) AS months_since, count(*) AS active_buyers,
    first(size) AS cohort_size, count(*) / CAST(first(size) AS DOUBLE) AS retention
FROM cohorts JOIN (SELECT cohort_month, count(DISTINCT o_custkey) AS size FROM cohorts GROUP BY 1) USING (cohort_month)
GROUP BY 1, 2
