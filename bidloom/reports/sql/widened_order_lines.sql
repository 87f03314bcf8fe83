SELECT lo_orderkey, lo_linenumber, lo_partkey, lo_suppkey, lo_revenue,
       d_year, p_category, p_brand1, s_region
FROM lineorder
JOIN dwdate ON lo_orderdate = d_datekey
JOIN star_part ON lo_partkey = p_partkey
JOIN star_supplier ON lo_suppkey = s_suppkey
