SELECT 'geo_region' AS table_name, CAST(SUM(copies) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS extra_copies, COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM (SELECT *, COUNT(*) AS copies FROM geo_region GROUP BY ALL) g_geo_region
UNION ALL
SELECT 'geo_nation' AS table_name, CAST(SUM(copies) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS extra_copies, COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM (SELECT *, COUNT(*) AS copies FROM geo_nation GROUP BY ALL) g_geo_nation
UNION ALL
SELECT 'buyer' AS table_name, CAST(SUM(copies) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS extra_copies, COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM (SELECT *, COUNT(*) AS copies FROM buyer GROUP BY ALL) g_buyer
UNION ALL
SELECT 'provider' AS table_name, CAST(SUM(copies) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS extra_copies, COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM (SELECT *, COUNT(*) AS copies FROM provider GROUP BY ALL) g_provider
UNION ALL
SELECT 'product' AS table_name, CAST(SUM(copies) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS extra_copies, COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM (SELECT *, COUNT(*) AS copies FROM product GROUP BY ALL) g_product
UNION ALL
SELECT 'offer' AS table_name, CAST(SUM(copies) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS extra_copies, COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM (SELECT *, COUNT(*) AS copies FROM offer GROUP BY ALL) g_offer
UNION ALL
SELECT 'purchase' AS table_name, CAST(SUM(copies) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS extra_copies, COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM (SELECT *, COUNT(*) AS copies FROM purchase GROUP BY ALL) g_purchase
UNION ALL
SELECT 'purchase_line' AS table_name, CAST(SUM(copies) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS extra_copies, COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM (SELECT *, COUNT(*) AS copies FROM purchase_line GROUP BY ALL) g_purchase_line
