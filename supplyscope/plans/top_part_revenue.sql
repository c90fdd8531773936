SELECT p_name AS part_name, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM purchase_line JOIN product ON p_partkey = l_partkey
GROUP BY 1
QUALIFY row_number() OVER (ORDER BY sum(l_extendedprice * (1 - l_discount)) DESC NULLS LAST, p_name) = 1
