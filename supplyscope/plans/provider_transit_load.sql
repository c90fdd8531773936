WITH sent AS (
    SELECT row_number() OVER () AS line, l_suppkey, l_shipdate, l_receiptdate
    FROM (SELECT DISTINCT * FROM purchase_line)
    WHERE l_suppkey IS NOT NULL AND l_receiptdate >= l_shipdate
),
daily AS (
    SELECT l_suppkey, day, count(*) AS under_way
    FROM (SELECT l_suppkey, CAST(unnest(generate_series(l_shipdate, l_receiptdate, INTERVAL 1 DAY)) AS DATE) AS day FROM sent)
    GROUP BY ALL
),
busiest AS (SELECT l_suppkey, max(under_way) AS peak_lines, arg_min(day, (-under_way, day)) AS peak_day FROM daily GROUP BY 1),
pairs AS (
    SELECT a.l_suppkey, count(b.line) AS overlapping_pairs
    FROM sent AS a LEFT JOIN sent AS b
        ON b.l_suppkey = a.l_suppkey AND b.line > a.line AND b.l_shipdate <= a.l_receiptdate AND a.l_shipdate <= b.l_receiptdate
    GROUP BY 1
)
SELECT l_suppkey, count(*) AS line_count, any_value(peak_lines) AS peak_lines, any_value(peak_day) AS peak_day,
    any_value(overlapping_pairs) AS overlapping_pairs
FROM sent JOIN busiest USING (l_suppkey) JOIN pairs USING (l_suppkey)
GROUP BY 1
