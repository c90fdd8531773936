WITH {facts}SELECT ps_partkey, CAST(sum(stock_value) AS DECIMAL(36,2)) AS value
FROM offered
WHERE nation = 'GERMANY'
GROUP BY 1
QUALIFY CAST(sum(stock_value) AS DECIMAL(28,2)) > 0.0001 * CAST(sum(sum(stock_value)) OVER () AS DECIMAL(28,2))
