SELECT exchange, sum(bids)::BIGINT AS total_bids
FROM clean_bids
GROUP BY ALL
ORDER BY total_bids DESC, exchange
