WITH per_part AS (
    SELECT p_partkey, p_name, count(*) AS lines, sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM purchase_line JOIN product ON p_partkey = l_partkey
    GROUP BY ALL
)
SELECT p_name AS part_name, revenue FROM per_part ORDER BY lines DESC, p_partkey LIMIT 1
