SELECT strftime(datetime, '%Y-%m-%d') AS day,
       count(*) AS records, sum(bids)::BIGINT AS bids, sum(revenue) AS revenue
FROM clean_bids
WHERE arrived_at < TIMESTAMPTZ '2025-03-14 00:00:00+00' OR day BETWEEN '2025-03-12' AND '2025-03-16'
GROUP BY ALL
