SELECT l_orderkey, l_linenumber, l_quantity, l_discount, l_tax, l_extendedprice
FROM purchase_line
WHERE l_quantity >= 45
  AND l_discount > 0.05
  AND l_tax <= 0.02
  AND l_returnflag <> 'N'
  AND l_linenumber = 1
  AND l_extendedprice < 50000
