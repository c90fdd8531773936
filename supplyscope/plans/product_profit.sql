WITH {facts}SELECT nation, o_year, sum(revenue - ps_supplycost * l_quantity) AS sum_profit
FROM ordered JOIN offered ON ps_suppkey = l_suppkey AND ps_partkey = l_partkey
WHERE contains(p_name, 'green')
GROUP BY ALL
