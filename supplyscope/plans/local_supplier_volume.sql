WITH {facts}SELECT buyer_nation AS n_name, sum(revenue) AS revenue
FROM sold
WHERE s_nationkey = c_nationkey AND buyer_region = 'ASIA' AND o_year = 1994
GROUP BY 1
