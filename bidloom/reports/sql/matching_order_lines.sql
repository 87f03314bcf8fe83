SELECT lo_orderkey, lo_linenumber, lo_orderdate, lo_partkey, lo_suppkey, p_brand1, lo_revenue
FROM lineorder
JOIN star_part ON lo_partkey = p_partkey
JOIN star_supplier ON lo_suppkey = s_suppkey
WHERE p_category = 'MFGR#12' AND s_region = 'AMERICA'
