SELECT (row_number() OVER (ORDER BY d_year, p_brand1))::INT AS row_no, d_year, p_brand1,
       sum(lo_revenue)::BIGINT AS revenue
FROM widened_order_lines
GROUP BY d_year, p_brand1
ORDER BY row_no
LIMIT 1000
