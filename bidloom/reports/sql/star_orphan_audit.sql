SELECT CASE WHEN lo_orderdate IS NULL THEN 'missing'
            WHEN lo_orderdate IN (SELECT d_datekey FROM dwdate) THEN 'matched'
            ELSE 'unknown' END AS date_status,
       CASE WHEN lo_partkey IS NULL THEN 'missing'
            WHEN lo_partkey IN (SELECT p_partkey FROM star_part) THEN 'matched'
            ELSE 'unknown' END AS part_status,
       CASE WHEN lo_suppkey IS NULL THEN 'missing'
            WHEN lo_suppkey IN (SELECT s_suppkey FROM star_supplier) THEN 'matched'
            ELSE 'unknown' END AS supplier_status,
       count(*) AS line_count, sum(lo_revenue)::BIGINT AS revenue
FROM lineorder
GROUP BY 1, 2, 3
