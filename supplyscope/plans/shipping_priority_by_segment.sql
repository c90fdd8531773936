WITH {facts}SELECT c_mktsegment, l_orderkey, sum(revenue) AS revenue, o_orderdate, o_shippriority
FROM sold
WHERE c_mktsegment IS NOT NULL AND DATE '1995-03-15' > o_orderdate AND DATE '1995-03-15' < l_shipdate
GROUP BY c_mktsegment, l_orderkey, o_orderdate, o_shippriority
QUALIFY row_number() OVER (PARTITION BY c_mktsegment ORDER BY sum(revenue) DESC NULLS LAST, o_orderdate, l_orderkey) <= 20
