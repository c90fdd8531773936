WITH {facts}SELECT c_custkey, c_name, sum(revenue) AS revenue, c_acctbal, buyer_nation AS n_name, c_address, c_phone, c_comment
FROM sold
WHERE l_returnflag = 'R' AND date_trunc('quarter', o_orderdate) = DATE '1993-10-01' AND buyer_nation IS NOT NULL
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, c_custkey
LIMIT 20
