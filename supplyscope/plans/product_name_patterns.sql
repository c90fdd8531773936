SELECT COUNT(*) FILTER (WHERE p_type LIKE 'PROMO%') AS prefix_count,
       COUNT(*) FILTER (WHERE p_type LIKE '%BRASS') AS suffix_count,
       COUNT(*) FILTER (WHERE p_name LIKE '%green%') AS substring_count,
       COUNT(*) FILTER (WHERE p_name LIKE '%green%blue%') AS ordered_words_count
FROM product
