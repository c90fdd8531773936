SELECT s_suppkey, s_name,
       CAST(date_trunc('month', l_receiptdate) AS DATE) AS receipt_month,
       COUNT(*) AS received_lines,
       COUNT(*) FILTER (WHERE l_commitdate < l_receiptdate) AS late_lines,
       CAST(SUM(CASE WHEN l_commitdate < l_receiptdate THEN l_receiptdate - l_commitdate END) AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE l_commitdate < l_receiptdate), 0) AS mean_days_late
FROM purchase_line
JOIN provider ON l_suppkey = s_suppkey
WHERE l_receiptdate IS NOT NULL
GROUP BY s_suppkey, s_name, receipt_month
ORDER BY s_suppkey, receipt_month
