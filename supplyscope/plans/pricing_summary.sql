SELECT l_returnflag, l_linestatus, CAST(sum(l_quantity) AS DECIMAL(25,2)) AS sum_qty,
    CAST(sum(l_extendedprice) AS DECIMAL(25,2)) AS sum_base_price,
    sum(l_extendedprice * (1 - l_discount)) AS sum_disc_price,
    sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS sum_charge,
    avg(l_quantity) AS avg_qty, avg(l_extendedprice) AS avg_price, avg(l_discount) AS avg_disc, count(*) AS count_order
FROM purchase_line
GROUP BY ALL
