WITH {facts}SELECT o_year, CAST(coalesce(sum(revenue) FILTER (seller_nation = 'BRAZIL'), 0) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) AS mkt_share
FROM sold
WHERE p_type = 'ECONOMY ANODIZED STEEL' AND o_year IN (1995, 1996) AND buyer_region = 'AMERICA' AND seller_nation IS NOT NULL
GROUP BY 1
