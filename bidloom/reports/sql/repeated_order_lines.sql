SELECT d_year, count(*) AS line_count, count(*) FILTER (copy_no > 1) AS repeated_lines,
       sum(lo_revenue)::BIGINT AS revenue,
       sum(lo_revenue * (copy_no > 1)::INT)::BIGINT AS repeated_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY line) AS copy_no FROM lineorder AS line)
LEFT JOIN dwdate ON lo_orderdate = d_datekey
GROUP BY d_year
