WITH daily AS (
    SELECT exchange, datetime::DATE AS day, coalesce(sum(bids), 0)::BIGINT AS bids
    FROM clean_bids
    WHERE datetime IS NOT NULL
    GROUP BY ALL
)
SELECT this.exchange, this.day::VARCHAR AS day, this.bids,
       this.bids - sum(if(past.day = this.day - 1, past.bids, 0))::BIGINT AS day_change,
       sum(if(past.day > this.day - 7, past.bids, 0))::BIGINT AS bids_7d,
       sum(past.bids)::BIGINT AS bids_to_date
FROM daily AS this
JOIN daily AS past ON past.exchange IS NOT DISTINCT FROM this.exchange AND past.day <= this.day
GROUP BY this.exchange, this.day, this.bids
