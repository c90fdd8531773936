SELECT 100 * CAST(coalesce(sum(l_extendedprice * (1 - l_discount)) FILTER (p_type LIKE 'PROMO%'), 0) AS DOUBLE)
    / CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS promo_revenue
FROM purchase_line JOIN product ON p_partkey = l_partkey
WHERE date_trunc('month', l_shipdate) = DATE '1995-09-01'
