WITH {facts}SELECT l_orderkey, sum(revenue) AS revenue, o_orderdate, o_shippriority
FROM sold
WHERE c_mktsegment = 'BUILDING' AND DATE '1995-03-15' > o_orderdate AND DATE '1995-03-15' < l_shipdate
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, o_orderdate, l_orderkey
LIMIT 20
