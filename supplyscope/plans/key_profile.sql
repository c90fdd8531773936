SELECT table_name, key_columns, row_count, distinct_keys, null_key_rows, max_frequency,
       null_key_rows = 0 AND max_frequency <= 1 AS is_unique
FROM (
SELECT 'geo_region' AS table_name, 'r_regionkey' AS key_columns,
       (SELECT COUNT(*) FROM geo_region) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT r_regionkey FROM geo_region WHERE NOT (r_regionkey IS NULL))) AS distinct_keys,
       (SELECT COUNT(*) FROM geo_region WHERE r_regionkey IS NULL) AS null_key_rows,
       (SELECT COALESCE(MAX(n), 0) FROM (SELECT COUNT(*) AS n FROM geo_region WHERE NOT (r_regionkey IS NULL) GROUP BY r_regionkey)) AS max_frequency
UNION ALL
SELECT 'geo_nation' AS table_name, 'n_nationkey' AS key_columns,
       (SELECT COUNT(*) FROM geo_nation) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT n_nationkey FROM geo_nation WHERE NOT (n_nationkey IS NULL))) AS distinct_keys,
       (SELECT COUNT(*) FROM geo_nation WHERE n_nationkey IS NULL) AS null_key_rows,
       (SELECT COALESCE(MAX(n), 0) FROM (SELECT COUNT(*) AS n FROM geo_nation WHERE NOT (n_nationkey IS NULL) GROUP BY n_nationkey)) AS max_frequency
UNION ALL
SELECT 'buyer' AS table_name, 'c_custkey' AS key_columns,
       (SELECT COUNT(*) FROM buyer) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT c_custkey FROM buyer WHERE NOT (c_custkey IS NULL))) AS distinct_keys,
       (SELECT COUNT(*) FROM buyer WHERE c_custkey IS NULL) AS null_key_rows,
       (SELECT COALESCE(MAX(n), 0) FROM (SELECT COUNT(*) AS n FROM buyer WHERE NOT (c_custkey IS NULL) GROUP BY c_custkey)) AS max_frequency
UNION ALL
SELECT 'provider' AS table_name, 's_suppkey' AS key_columns,
       (SELECT COUNT(*) FROM provider) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT s_suppkey FROM provider WHERE NOT (s_suppkey IS NULL))) AS distinct_keys,
       (SELECT COUNT(*) FROM provider WHERE s_suppkey IS NULL) AS null_key_rows,
       (SELECT COALESCE(MAX(n), 0) FROM (SELECT COUNT(*) AS n FROM provider WHERE NOT (s_suppkey IS NULL) GROUP BY s_suppkey)) AS max_frequency
UNION ALL
SELECT 'product' AS table_name, 'p_partkey' AS key_columns,
       (SELECT COUNT(*) FROM product) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT p_partkey FROM product WHERE NOT (p_partkey IS NULL))) AS distinct_keys,
       (SELECT COUNT(*) FROM product WHERE p_partkey IS NULL) AS null_key_rows,
       (SELECT COALESCE(MAX(n), 0) FROM (SELECT COUNT(*) AS n FROM product WHERE NOT (p_partkey IS NULL) GROUP BY p_partkey)) AS max_frequency
UNION ALL
SELECT 'offer' AS table_name, 'ps_partkey,ps_suppkey' AS key_columns,
       (SELECT COUNT(*) FROM offer) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT ps_partkey, ps_suppkey FROM offer WHERE NOT (ps_partkey IS NULL OR ps_suppkey IS NULL))) AS distinct_keys,
       (SELECT COUNT(*) FROM offer WHERE ps_partkey IS NULL OR ps_suppkey IS NULL) AS null_key_rows,
       (SELECT COALESCE(MAX(n), 0) FROM (SELECT COUNT(*) AS n FROM offer WHERE NOT (ps_partkey IS NULL OR ps_suppkey IS NULL) GROUP BY ps_partkey, ps_suppkey)) AS max_frequency
UNION ALL
SELECT 'purchase' AS table_name, 'o_orderkey' AS key_columns,
       (SELECT COUNT(*) FROM purchase) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT o_orderkey FROM purchase WHERE NOT (o_orderkey IS NULL))) AS distinct_keys,
       (SELECT COUNT(*) FROM purchase WHERE o_orderkey IS NULL) AS null_key_rows,
       (SELECT COALESCE(MAX(n), 0) FROM (SELECT COUNT(*) AS n FROM purchase WHERE NOT (o_orderkey IS NULL) GROUP BY o_orderkey)) AS max_frequency
UNION ALL
SELECT 'purchase_line' AS table_name, 'l_orderkey,l_linenumber' AS key_columns,
       (SELECT COUNT(*) FROM purchase_line) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT l_orderkey, l_linenumber FROM purchase_line WHERE NOT (l_orderkey IS NULL OR l_linenumber IS NULL))) AS distinct_keys,
       (SELECT COUNT(*) FROM purchase_line WHERE l_orderkey IS NULL OR l_linenumber IS NULL) AS null_key_rows,
       (SELECT COALESCE(MAX(n), 0) FROM (SELECT COUNT(*) AS n FROM purchase_line WHERE NOT (l_orderkey IS NULL OR l_linenumber IS NULL) GROUP BY l_orderkey, l_linenumber)) AS max_frequency
) profile
ORDER BY table_name
