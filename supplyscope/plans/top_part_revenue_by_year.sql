WITH per_name AS (
    SELECT CAST(year(l_shipdate) AS INTEGER) AS l_year, p_name AS part_name, sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM purchase_line JOIN product ON p_partkey = l_partkey
    GROUP BY ALL
)
FROM per_name QUALIFY row_number() OVER (PARTITION BY l_year ORDER BY revenue DESC NULLS LAST) = 1
