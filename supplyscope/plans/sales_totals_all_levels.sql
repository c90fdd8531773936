SELECT r_name AS region, n_name AS nation, CAST(year(o_orderdate) AS INTEGER) AS order_year,
    sum(l_extendedprice * (1 - l_discount)) AS revenue, count(*) AS line_count, count(DISTINCT c_custkey) AS buyer_count
FROM buyer
JOIN purchase ON o_custkey = c_custkey
JOIN purchase_line ON l_orderkey = o_orderkey
JOIN geo_nation ON n_nationkey = c_nationkey
JOIN geo_region ON r_regionkey = n_regionkey
GROUP BY GROUPING SETS ((1, 2, 3), (1, 3), (3), (1, 2), (1), ())
