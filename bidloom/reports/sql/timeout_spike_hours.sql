WITH hourly AS (
    SELECT exchange, date_trunc('hour', datetime) AS hour_start,
           sum(requests)::BIGINT AS requests, sum(timeouts)::BIGINT AS timeouts
    FROM clean_bids
    WHERE datetime IS NOT NULL AND requests > 0 AND timeouts >= 0
    GROUP BY ALL
)
SELECT this.*, this.timeouts / this.requests AS timeout_rate,
       sum(past.timeouts) / sum(past.requests) AS baseline_rate
FROM hourly AS this
JOIN hourly AS past
  ON past.exchange IS NOT DISTINCT FROM this.exchange
 AND past.hour_start >= this.hour_start - INTERVAL 24 HOURS AND past.hour_start < this.hour_start
GROUP BY this.exchange, this.hour_start, this.requests, this.timeouts
HAVING this.requests >= 100 AND sum(past.requests) >= 100
   AND this.timeouts * sum(past.requests) > 2 * sum(past.timeouts) * this.requests
