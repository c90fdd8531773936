SELECT c.c_custkey, c.c_name, n.n_name
FROM buyer AS c
JOIN geo_nation AS n ON c.c_nationkey = n.n_nationkey
