WITH orders AS (SELECT DISTINCT o_orderkey, o_custkey, o_orderdate FROM purchase),
delivery AS (
    SELECT o_custkey AS receiver, l_receiptdate, l_receiptdate > l_commitdate AS late
    FROM (SELECT DISTINCT * FROM purchase_line) JOIN orders ON o_orderkey = l_orderkey
    WHERE l_receiptdate IS NOT NULL
),
latest AS (
    SELECT o_orderkey, o_custkey, o_orderdate, max(l_receiptdate) AS last_receipt
    FROM orders LEFT JOIN delivery ON receiver = o_custkey AND l_receiptdate < o_orderdate
    GROUP BY ALL
)
SELECT o_orderkey, o_custkey, o_orderdate, last_receipt, CAST(o_orderdate - last_receipt AS INTEGER) AS days_since,
    count(receiver) AS lines_received, count(*) FILTER (late) AS late_lines
FROM latest LEFT JOIN delivery ON receiver = o_custkey AND l_receiptdate = last_receipt
GROUP BY ALL
