WITH measured AS (
    SELECT l_partkey, l_quantity, l_extendedprice, count(l_quantity) OVER same AS lines, sum(l_quantity) OVER same AS units
    FROM purchase_line
    WINDOW same AS ()
)
SELECT CAST(sum(l_extendedprice) AS DOUBLE) / 7.0 AS avg_yearly
FROM measured JOIN product ON p_partkey = l_partkey
WHERE p_container = 'MED BOX' AND p_brand = 'Brand#23' AND 5 * l_quantity * lines < units
