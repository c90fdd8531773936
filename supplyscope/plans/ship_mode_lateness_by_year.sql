WITH {facts}SELECT CAST(year(l_receiptdate) AS INTEGER) AS l_year, l_shipmode,
    count(*) FILTER (o_orderpriority IN ('1-URGENT', '2-HIGH')) AS high_line_count,
    count(*) FILTER (o_orderpriority NOT IN ('1-URGENT', '2-HIGH')) AS low_line_count
FROM ordered
WHERE l_receiptdate > l_commitdate AND l_commitdate > l_shipdate
GROUP BY ALL
