WITH {facts}SELECT buyer_region AS r_name, buyer_nation AS n_name, o_year, sum(revenue) AS revenue
FROM sold
WHERE s_nationkey = c_nationkey AND buyer_region IS NOT NULL
GROUP BY ALL
