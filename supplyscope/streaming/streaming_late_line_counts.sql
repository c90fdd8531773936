SELECT CAST(date_trunc('month', l_receiptdate) AS DATE) AS receipt_month, l_shipmode,
       CAST(SUM(CASE WHEN o_orderpriority = '1-URGENT' OR o_orderpriority = '2-HIGH' THEN 1 ELSE 0 END) AS BIGINT) AS high_line_count,
       CAST(SUM(CASE WHEN o_orderpriority <> '1-URGENT' AND o_orderpriority <> '2-HIGH' THEN 1 ELSE 0 END) AS BIGINT) AS low_line_count
FROM (SELECT DISTINCT * FROM purchase_line) lines, purchase
WHERE o_orderkey = l_orderkey
  AND l_shipdate < l_commitdate
  AND l_commitdate < l_receiptdate
GROUP BY receipt_month, l_shipmode
