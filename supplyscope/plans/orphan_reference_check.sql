SELECT 'geo_nation.n_regionkey' AS child, 'geo_region.r_regionkey' AS parent,
       (SELECT COUNT(*) FROM geo_nation ch WHERE ch.n_regionkey IS NOT NULL) AS child_rows,
       (SELECT COUNT(*) FROM geo_nation ch WHERE ch.n_regionkey IS NOT NULL AND NOT EXISTS (SELECT * FROM geo_region pa WHERE pa.r_regionkey = ch.n_regionkey)) AS orphan_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT ch.n_regionkey FROM geo_nation ch WHERE ch.n_regionkey IS NOT NULL AND NOT EXISTS (SELECT * FROM geo_region pa WHERE pa.r_regionkey = ch.n_regionkey))) AS orphan_keys
UNION ALL
SELECT 'buyer.c_nationkey' AS child, 'geo_nation.n_nationkey' AS parent,
       (SELECT COUNT(*) FROM buyer ch WHERE ch.c_nationkey IS NOT NULL) AS child_rows,
       (SELECT COUNT(*) FROM buyer ch WHERE ch.c_nationkey IS NOT NULL AND NOT EXISTS (SELECT * FROM geo_nation pa WHERE pa.n_nationkey = ch.c_nationkey)) AS orphan_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT ch.c_nationkey FROM buyer ch WHERE ch.c_nationkey IS NOT NULL AND NOT EXISTS (SELECT * FROM geo_nation pa WHERE pa.n_nationkey = ch.c_nationkey))) AS orphan_keys
UNION ALL
SELECT 'provider.s_nationkey' AS child, 'geo_nation.n_nationkey' AS parent,
       (SELECT COUNT(*) FROM provider ch WHERE ch.s_nationkey IS NOT NULL) AS child_rows,
       (SELECT COUNT(*) FROM provider ch WHERE ch.s_nationkey IS NOT NULL AND NOT EXISTS (SELECT * FROM geo_nation pa WHERE pa.n_nationkey = ch.s_nationkey)) AS orphan_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT ch.s_nationkey FROM provider ch WHERE ch.s_nationkey IS NOT NULL AND NOT EXISTS (SELECT * FROM geo_nation pa WHERE pa.n_nationkey = ch.s_nationkey))) AS orphan_keys
UNION ALL
SELECT 'purchase.o_custkey' AS child, 'buyer.c_custkey' AS parent,
       (SELECT COUNT(*) FROM purchase ch WHERE ch.o_custkey IS NOT NULL) AS child_rows,
       (SELECT COUNT(*) FROM purchase ch WHERE ch.o_custkey IS NOT NULL AND NOT EXISTS (SELECT * FROM buyer pa WHERE pa.c_custkey = ch.o_custkey)) AS orphan_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT ch.o_custkey FROM purchase ch WHERE ch.o_custkey IS NOT NULL AND NOT EXISTS (SELECT * FROM buyer pa WHERE pa.c_custkey = ch.o_custkey))) AS orphan_keys
UNION ALL
SELECT 'purchase_line.l_orderkey' AS child, 'purchase.o_orderkey' AS parent,
       (SELECT COUNT(*) FROM purchase_line ch WHERE ch.l_orderkey IS NOT NULL) AS child_rows,
       (SELECT COUNT(*) FROM purchase_line ch WHERE ch.l_orderkey IS NOT NULL AND NOT EXISTS (SELECT * FROM purchase pa WHERE pa.o_orderkey = ch.l_orderkey)) AS orphan_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT ch.l_orderkey FROM purchase_line ch WHERE ch.l_orderkey IS NOT NULL AND NOT EXISTS (SELECT * FROM purchase pa WHERE pa.o_orderkey = ch.l_orderkey))) AS orphan_keys
UNION ALL
SELECT 'purchase_line.l_partkey' AS child, 'product.p_partkey' AS parent,
       (SELECT COUNT(*) FROM purchase_line ch WHERE ch.l_partkey IS NOT NULL) AS child_rows,
       (SELECT COUNT(*) FROM purchase_line ch WHERE ch.l_partkey IS NOT NULL AND NOT EXISTS (SELECT * FROM product pa WHERE pa.p_partkey = ch.l_partkey)) AS orphan_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT ch.l_partkey FROM purchase_line ch WHERE ch.l_partkey IS NOT NULL AND NOT EXISTS (SELECT * FROM product pa WHERE pa.p_partkey = ch.l_partkey))) AS orphan_keys
UNION ALL
SELECT 'offer.ps_partkey' AS child, 'product.p_partkey' AS parent,
       (SELECT COUNT(*) FROM offer ch WHERE ch.ps_partkey IS NOT NULL) AS child_rows,
       (SELECT COUNT(*) FROM offer ch WHERE ch.ps_partkey IS NOT NULL AND NOT EXISTS (SELECT * FROM product pa WHERE pa.p_partkey = ch.ps_partkey)) AS orphan_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT ch.ps_partkey FROM offer ch WHERE ch.ps_partkey IS NOT NULL AND NOT EXISTS (SELECT * FROM product pa WHERE pa.p_partkey = ch.ps_partkey))) AS orphan_keys
UNION ALL
SELECT 'purchase_line.l_suppkey' AS child, 'provider.s_suppkey' AS parent,
       (SELECT COUNT(*) FROM purchase_line ch WHERE ch.l_suppkey IS NOT NULL) AS child_rows,
       (SELECT COUNT(*) FROM purchase_line ch WHERE ch.l_suppkey IS NOT NULL AND NOT EXISTS (SELECT * FROM provider pa WHERE pa.s_suppkey = ch.l_suppkey)) AS orphan_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT ch.l_suppkey FROM purchase_line ch WHERE ch.l_suppkey IS NOT NULL AND NOT EXISTS (SELECT * FROM provider pa WHERE pa.s_suppkey = ch.l_suppkey))) AS orphan_keys
UNION ALL
SELECT 'offer.ps_suppkey' AS child, 'provider.s_suppkey' AS parent,
       (SELECT COUNT(*) FROM offer ch WHERE ch.ps_suppkey IS NOT NULL) AS child_rows,
       (SELECT COUNT(*) FROM offer ch WHERE ch.ps_suppkey IS NOT NULL AND NOT EXISTS (SELECT * FROM provider pa WHERE pa.s_suppkey = ch.ps_suppkey)) AS orphan_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT ch.ps_suppkey FROM offer ch WHERE ch.ps_suppkey IS NOT NULL AND NOT EXISTS (SELECT * FROM provider pa WHERE pa.s_suppkey = ch.ps_suppkey))) AS orphan_keys
UNION ALL
SELECT 'purchase_line.l_partkey,l_suppkey' AS child, 'offer.ps_partkey,ps_suppkey' AS parent,
       (SELECT COUNT(*) FROM purchase_line ch WHERE ch.l_partkey IS NOT NULL AND ch.l_suppkey IS NOT NULL) AS child_rows,
       (SELECT COUNT(*) FROM purchase_line ch WHERE ch.l_partkey IS NOT NULL AND ch.l_suppkey IS NOT NULL AND NOT EXISTS (SELECT * FROM offer pa WHERE pa.ps_partkey = ch.l_partkey AND pa.ps_suppkey = ch.l_suppkey)) AS orphan_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT ch.l_partkey, ch.l_suppkey FROM purchase_line ch WHERE ch.l_partkey IS NOT NULL AND ch.l_suppkey IS NOT NULL AND NOT EXISTS (SELECT * FROM offer pa WHERE pa.ps_partkey = ch.l_partkey AND pa.ps_suppkey = ch.l_suppkey))) AS orphan_keys
