SELECT o_orderkey, o_orderdate, o_totalprice
FROM purchase
WHERE o_orderdate BETWEEN DATE '1995-01-01' AND DATE '1996-12-31'
