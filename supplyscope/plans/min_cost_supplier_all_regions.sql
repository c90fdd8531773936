WITH {facts}SELECT region AS r_name, s_acctbal, s_name, nation AS n_name, p_partkey, p_mfgr, s_address, s_phone, s_comment
FROM offered
WHERE suffix(p_type, 'BRASS') AND p_size = 20 AND region IS NOT NULL
QUALIFY rank() OVER (PARTITION BY region, p_partkey ORDER BY ps_supplycost) = 1
