SELECT 'geo_region' AS table_name, COUNT(*) AS row_count FROM geo_region
UNION ALL
SELECT 'geo_nation' AS table_name, COUNT(*) AS row_count FROM geo_nation
UNION ALL
SELECT 'buyer' AS table_name, COUNT(*) AS row_count FROM buyer
UNION ALL
SELECT 'provider' AS table_name, COUNT(*) AS row_count FROM provider
UNION ALL
SELECT 'product' AS table_name, COUNT(*) AS row_count FROM product
UNION ALL
SELECT 'offer' AS table_name, COUNT(*) AS row_count FROM offer
UNION ALL
SELECT 'purchase' AS table_name, COUNT(*) AS row_count FROM purchase
UNION ALL
SELECT 'purchase_line' AS table_name, COUNT(*) AS row_count FROM purchase_line
