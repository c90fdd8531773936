SELECT CAST(date_trunc('quarter', o_orderdate) AS DATE) AS quarter_start, o_orderpriority, count(*) AS order_count
FROM purchase SEMI JOIN purchase_line ON l_orderkey = o_orderkey AND l_receiptdate > l_commitdate
GROUP BY ALL
