WITH orders AS (SELECT DISTINCT o_orderkey, o_custkey, o_orderdate, o_totalprice FROM purchase),
started AS (
    SELECT DISTINCT o_custkey AS buyer, o_orderdate AS period_start FROM orders AS own
    WHERE NOT EXISTS (
        FROM orders AS earlier
        WHERE earlier.o_custkey = own.o_custkey AND earlier.o_orderdate < own.o_orderdate AND earlier.o_orderdate >= own.o_orderdate - 90
    )
),
held AS (
    SELECT o_custkey, period_start, max(o_orderdate) AS period_end, count(*) AS order_count, CAST(sum(o_totalprice) AS DECIMAL(25,2)) AS total_price
    FROM orders ASOF JOIN started ON buyer = o_custkey AND period_start <= o_orderdate
    GROUP BY ALL
)
SELECT *, CAST(period_start - lag(period_end) OVER (PARTITION BY o_custkey ORDER BY period_start) AS INTEGER) AS silent_days
FROM held
