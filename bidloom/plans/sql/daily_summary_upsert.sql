SELECT strftime(datetime, '%Y-%m-%d') AS day, exchange, device,
       sum(requests)::BIGINT AS requests, sum(bids)::BIGINT AS bids,
       sum(timeouts)::BIGINT AS timeouts, sum(revenue) AS revenue, avg(avg_time) AS avg_time,
       CASE WHEN max(arrived_at) < TIMESTAMPTZ '2025-03-17 00:00:00+00' THEN 'kept'
            WHEN min(arrived_at) < TIMESTAMPTZ '2025-03-17 00:00:00+00' THEN 'updated'
            ELSE 'inserted' END AS status
FROM clean_bids
GROUP BY ALL
