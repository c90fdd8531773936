SELECT c_nationkey, c_acctbal, c_name, c_custkey
FROM buyer
ORDER BY c_nationkey NULLS LAST, c_acctbal DESC NULLS LAST, c_name, c_custkey
