SELECT device, count(*) AS records, sum(bids)::BIGINT AS bids, sum(revenue) AS revenue,
       min(datetime) AS first_seen, max(datetime) AS last_seen
FROM clean_bids
GROUP BY ALL
