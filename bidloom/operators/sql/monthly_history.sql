SELECT strftime(datetime, '%Y-%m') AS month, exchange,
       sum(requests)::BIGINT AS requests, sum(bids)::BIGINT AS bids,
       sum(timeouts)::BIGINT AS timeouts, sum(revenue) AS revenue,
       avg(coalesce(avg_time, avgtime)) AS avg_time
FROM (FROM archive_as_text UNION ALL BY NAME FROM clean_bids UNION ALL BY NAME FROM bid_feed)
GROUP BY month, exchange
