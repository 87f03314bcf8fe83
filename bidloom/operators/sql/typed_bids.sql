SELECT datetime, exchange, trader, traderid, domain, country, device,
       requests, bids, timeouts, revenue, avg_time AS avgtime
FROM clean_bids
