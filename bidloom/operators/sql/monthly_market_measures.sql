SELECT strftime(datetime, '%Y-%m') AS month, country, domain,
       sum(requests)::BIGINT AS requests, sum(bids)::BIGINT AS bids,
       avg(timeouts) AS timeouts, avg(revenue) AS revenue, avg(avg_time) AS avg_time
FROM clean_bids
GROUP BY ALL
