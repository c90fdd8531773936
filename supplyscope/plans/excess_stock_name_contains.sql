WITH {facts}, shipped AS (
    SELECT l_partkey, l_suppkey, sum(l_quantity) AS units FROM purchase_line WHERE year(l_shipdate) = 1994 GROUP BY ALL
), excess AS (
    SELECT DISTINCT ps_suppkey, nation AS n_name, s_name, s_address
    FROM offered JOIN shipped ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
    WHERE 2 * ps_availqty > units AND contains(p_name, 'forest') AND nation = 'CANADA'
)
SELECT s_name, s_address FROM excess
