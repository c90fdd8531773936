WITH rows_of_buyer AS (
    SELECT c_custkey, count(*) AS copies FROM buyer GROUP BY 1
), orders_of_buyer AS (
    SELECT o_custkey, count(*) AS orders FROM purchase WHERE o_comment NOT LIKE '%special%requests%' GROUP BY 1
)
SELECT copies * coalesce(orders, 0) AS c_count, count(*) AS custdist
FROM rows_of_buyer LEFT JOIN orders_of_buyer ON o_custkey = c_custkey
GROUP BY 1
