SELECT * EXCLUDE (arrived_at, load_id), arrived_at, load_id, count(*) OVER same AS copies
FROM bid_records
WINDOW same AS (
    PARTITION BY datetime, exchange, trader, traderid, domain, country, device,
                 requests, bids, timeouts, revenue, avg_time
)
QUALIFY row_number() OVER (same ORDER BY arrived_at, load_id) = 1
