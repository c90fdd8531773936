WITH {facts}SELECT nation AS n_name, ps_partkey, CAST(sum(stock_value) AS DECIMAL(36,2)) AS value
FROM offered
GROUP BY nation, ps_partkey
QUALIFY CAST(sum(stock_value) AS DECIMAL(28,2)) > 0.0001 * CAST(sum(sum(stock_value)) OVER (PARTITION BY nation) AS DECIMAL(28,2))
