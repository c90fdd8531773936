SELECT COUNT(*) AS line_count, CAST(SUM(l_quantity) AS DECIMAL(25,2)) AS total_quantity,
       CAST(SUM(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS revenue
FROM purchase_line
