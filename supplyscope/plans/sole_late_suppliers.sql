WITH {facts}, blame AS (
    SELECT l_orderkey AS order_key, count(DISTINCT l_suppkey) AS providers,
        count(DISTINCT l_suppkey) FILTER (l_receiptdate > l_commitdate) AS late_providers
    FROM purchase_line
    GROUP BY 1
)
SELECT s_name, count(*) AS numwait
FROM ordered
JOIN blame ON order_key = l_orderkey AND providers > 1 AND late_providers = 1
JOIN provider ON s_suppkey = l_suppkey
JOIN place ON place_key = s_nationkey
WHERE l_receiptdate > l_commitdate AND o_orderstatus = 'F' AND nation = 'SAUDI ARABIA'
GROUP BY ALL
