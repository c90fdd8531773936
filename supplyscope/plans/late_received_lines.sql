SELECT l_orderkey, l_linenumber, l_commitdate, l_receiptdate
FROM purchase_line
WHERE l_commitdate < l_receiptdate
