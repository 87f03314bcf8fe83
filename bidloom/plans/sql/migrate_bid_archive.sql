SELECT datetime, exchange, trader, traderid, domain, country, '' AS device,
       requests, bids, 0::BIGINT AS timeouts, revenue, avg_time AS avgtime
FROM archive_as_text
