SELECT grain, strftime(datetime, pattern) AS period, exchange, device,
       sum(requests)::BIGINT AS requests, sum(bids)::BIGINT AS bids,
       sum(timeouts)::BIGINT AS timeouts, sum(revenue) AS revenue, avg(avg_time) AS avg_time
FROM clean_bids, (VALUES ('day', '%Y-%m-%d'), ('month', '%Y-%m')) AS grains (grain, pattern)
GROUP BY ALL
