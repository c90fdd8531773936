SELECT o_orderpriority, count(*) AS order_count
FROM purchase SEMI JOIN purchase_line ON l_orderkey = o_orderkey AND l_receiptdate > l_commitdate
WHERE date_trunc('quarter', o_orderdate) = DATE '1993-07-01'
GROUP BY 1
