SELECT p_brand, CAST(avg(p_retailprice) AS DOUBLE) AS mean_price
FROM product
GROUP BY 1
HAVING avg(p_retailprice) > (SELECT avg(p_retailprice) FROM product)
