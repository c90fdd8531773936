place AS (
    SELECT n_nationkey AS place_key, n_name AS nation, r_name AS region
    FROM geo_nation LEFT JOIN geo_region ON r_regionkey = n_regionkey
),
ordered AS (
    SELECT *, l_extendedprice * (1 - l_discount) AS revenue, CAST(year(o_orderdate) AS INTEGER) AS o_year
    FROM purchase_line JOIN purchase ON o_orderkey = l_orderkey
),
sold AS (
    SELECT ordered.*, buyer.*, product.*, s_nationkey, CAST(year(l_shipdate) AS INTEGER) AS l_year,
        home.nation AS buyer_nation, home.region AS buyer_region, origin.nation AS seller_nation
    FROM ordered
    JOIN buyer ON c_custkey = o_custkey
    LEFT JOIN place AS home ON home.place_key = c_nationkey
    LEFT JOIN provider ON s_suppkey = l_suppkey
    LEFT JOIN place AS origin ON origin.place_key = s_nationkey
    LEFT JOIN product ON p_partkey = l_partkey
),
offered AS (
    SELECT *, ps_supplycost * ps_availqty AS stock_value
    FROM offer
    JOIN provider ON s_suppkey = ps_suppkey
    JOIN place ON place_key = s_nationkey
    LEFT JOIN product ON p_partkey = ps_partkey
)
