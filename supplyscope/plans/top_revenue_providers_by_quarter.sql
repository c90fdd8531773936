WITH sums AS (
    SELECT CAST(date_trunc('quarter', l_shipdate) AS DATE) AS quarter_start, s_suppkey, s_name, s_address, s_phone,
        sum(l_extendedprice * (1 - l_discount)) AS total_revenue
    FROM purchase_line JOIN provider ON s_suppkey = l_suppkey
    GROUP BY ALL
)
FROM sums QUALIFY total_revenue = max(total_revenue) OVER (PARTITION BY quarter_start)
