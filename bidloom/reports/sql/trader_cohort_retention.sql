WITH active AS (
    SELECT DISTINCT traderid, date_trunc('week', datetime)::DATE AS week
    FROM clean_bids
    WHERE datetime IS NOT NULL AND traderid IS NOT NULL
),
cohorts AS (
    SELECT traderid, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active
    GROUP BY traderid
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_traders,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (traderid)
GROUP BY cohort_week, week, cohort_size
