WITH item AS (
    SELECT o_orderkey, l_partkey, o_custkey, o_orderdate, CAST(sum(l_quantity) AS DECIMAL(25,2)) AS quantity
    FROM (SELECT DISTINCT * FROM purchase_line) JOIN (SELECT DISTINCT * FROM purchase) ON o_orderkey = l_orderkey
    GROUP BY ALL
)
SELECT item.*, count(*) AS near_orders, count(*) FILTER (other.quantity = item.quantity) AS same_quantity,
    CAST(min(abs(other.o_orderdate - item.o_orderdate)) AS INTEGER) AS nearest_days
FROM item JOIN item AS other
    ON other.o_custkey = item.o_custkey AND other.l_partkey = item.l_partkey AND other.o_orderkey <> item.o_orderkey
    AND abs(other.o_orderdate - item.o_orderdate) <= 7
GROUP BY ALL
