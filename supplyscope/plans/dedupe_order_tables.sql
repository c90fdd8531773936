SELECT 'geo_region' AS table_name, (SELECT COUNT(*) FROM geo_region) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM geo_region)) AS rows_out
UNION ALL
SELECT 'geo_nation' AS table_name, (SELECT COUNT(*) FROM geo_nation) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM geo_nation)) AS rows_out
UNION ALL
SELECT 'buyer' AS table_name, (SELECT COUNT(*) FROM buyer) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM buyer)) AS rows_out
UNION ALL
SELECT 'provider' AS table_name, (SELECT COUNT(*) FROM provider) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM provider)) AS rows_out
UNION ALL
SELECT 'product' AS table_name, (SELECT COUNT(*) FROM product) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product)) AS rows_out
UNION ALL
SELECT 'offer' AS table_name, (SELECT COUNT(*) FROM offer) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM offer)) AS rows_out
UNION ALL
SELECT 'purchase' AS table_name, (SELECT COUNT(*) FROM purchase) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase)) AS rows_out
UNION ALL
SELECT 'purchase_line' AS table_name, (SELECT COUNT(*) FROM purchase_line) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_line)) AS rows_out
