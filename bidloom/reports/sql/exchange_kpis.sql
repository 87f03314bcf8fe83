SELECT exchange, country, sum(requests)::BIGINT AS requests,
       sum(bids) / sum(requests) FILTER (bids IS NOT NULL) AS bid_rate,
       sum(timeouts) / sum(requests) FILTER (timeouts IS NOT NULL) AS timeout_rate,
       1000 * sum(revenue) / sum(requests) FILTER (revenue IS NOT NULL) AS revenue_per_thousand,
       sum(avg_time * requests) / sum(requests) FILTER (avg_time IS NOT NULL) AS weighted_time
FROM clean_bids
WHERE requests > 0
GROUP BY exchange, country
