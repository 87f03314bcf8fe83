SELECT exchange, sum(bids)::BIGINT AS total_bids
FROM bid_records
GROUP BY ALL
ORDER BY total_bids DESC, exchange
