WITH {facts}SELECT seller_nation AS supp_nation, buyer_nation AS cust_nation, l_year, sum(revenue) AS revenue
FROM sold
WHERE l_year IN (1995, 1996) AND seller_nation IS NOT NULL AND buyer_nation IS NOT NULL
GROUP BY ALL
