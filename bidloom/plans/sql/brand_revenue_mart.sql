WITH yearly AS (
    SELECT s_region, p_category, p_brand1, d_year,
           count(*) AS line_count, sum(lo_revenue)::BIGINT AS revenue
    FROM widened_order_lines
    GROUP BY ALL
)
SELECT this.*, past.revenue AS previous_revenue,
       if(past.revenue > 0, (this.revenue - past.revenue) / past.revenue, NULL) AS growth
FROM yearly AS this
LEFT JOIN yearly AS past
  ON past.s_region IS NOT DISTINCT FROM this.s_region
 AND past.p_category IS NOT DISTINCT FROM this.p_category
 AND past.p_brand1 IS NOT DISTINCT FROM this.p_brand1
 AND past.d_year = this.d_year - 1
