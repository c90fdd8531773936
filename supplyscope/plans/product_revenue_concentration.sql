WITH sold AS (
    SELECT p_partkey, p_name, sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM purchase_line JOIN product ON p_partkey = l_partkey
    GROUP BY ALL
    HAVING revenue IS NOT NULL
)
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
    CAST(sum(revenue) OVER (ORDER BY revenue DESC) AS DECIMAL(38,4)) AS cumulative_revenue,
    CAST(sum(revenue) OVER (ORDER BY revenue DESC) AS DOUBLE) / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS cumulative_share
FROM sold
