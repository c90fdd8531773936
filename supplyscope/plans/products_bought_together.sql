WITH held AS (
    SELECT DISTINCT l_orderkey, l_partkey FROM purchase_line
), each AS (
    SELECT l_partkey, count(*) AS orders FROM held GROUP BY 1
), pairs AS (
    SELECT a.l_partkey AS part_a, b.l_partkey AS part_b, count(*) AS pair_orders
    FROM held AS a JOIN held AS b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT part_a, part_b, pair_orders, x.orders AS a_orders, y.orders AS b_orders,
    CAST(pair_orders * (SELECT count(DISTINCT l_orderkey) FROM held) AS DOUBLE) / CAST(x.orders * y.orders AS DOUBLE) AS lift
FROM pairs JOIN each AS x ON x.l_partkey = part_a JOIN each AS y ON y.l_partkey = part_b
