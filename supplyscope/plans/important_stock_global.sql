WITH {facts}SELECT ps_partkey, CAST(sum(stock_value) AS DECIMAL(36,2)) AS value
FROM offered, (SELECT CAST(sum(ps_supplycost * ps_availqty) AS DECIMAL(28,2)) AS everywhere FROM offer)
WHERE nation = 'GERMANY'
GROUP BY ps_partkey, everywhere
HAVING CAST(sum(stock_value) AS DECIMAL(28,2)) > 0.0001 * everywhere
