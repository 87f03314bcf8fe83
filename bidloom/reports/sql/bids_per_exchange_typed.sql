SELECT exchange, sum(bids)::DOUBLE AS total_bids
FROM bid_feed
GROUP BY ALL
ORDER BY total_bids DESC, exchange
