-- Each load numbers its new values in ascending order, after those of the loads before it.
WITH loaded AS (
    SELECT *, arrived_at >= TIMESTAMPTZ '2025-03-17 00:00:00+00' AS is_later FROM clean_bids
),
first_loads AS (
    SELECT *,
           min(is_later) OVER (PARTITION BY exchange) AS exchange_load,
           min(is_later) OVER (PARTITION BY device) AS device_load,
           min(is_later) OVER (PARTITION BY traderid, trader) AS account_load,
           min(is_later) OVER (PARTITION BY domain, country) AS site_load
    FROM loaded
)
SELECT load_id, datetime, exchange, trader, traderid, domain, country, device,
       requests, bids, timeouts, revenue, avg_time,
       dense_rank() OVER (ORDER BY exchange_load, exchange) AS exchange_key,
       dense_rank() OVER (ORDER BY device_load, device) AS device_key,
       dense_rank() OVER (ORDER BY account_load, traderid, trader) AS account_key,
       dense_rank() OVER (ORDER BY site_load, domain, country) AS site_key
FROM first_loads
