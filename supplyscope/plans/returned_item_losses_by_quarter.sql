WITH {facts}SELECT CAST(date_trunc('quarter', o_orderdate) AS DATE) AS quarter_start, c_custkey, c_name, buyer_nation AS n_name,
    sum(revenue) AS revenue
FROM sold
WHERE l_returnflag = 'R' AND buyer_nation IS NOT NULL
GROUP BY ALL
