SELECT strftime(datetime, '%Y-%m-%d %H:00') AS hour, exchange, device,
       sum(requests)::BIGINT AS requests, sum(bids)::BIGINT AS bids,
       sum(timeouts)::BIGINT AS timeouts, sum(revenue) AS revenue, avg(avg_time) AS avg_time
FROM clean_bids
GROUP BY ALL
