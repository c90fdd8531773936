SELECT o_custkey, order_count
FROM (
    SELECT o_custkey, COUNT(*) AS order_count FROM purchase GROUP BY o_custkey
) per_buyer
WHERE order_count >= 10
