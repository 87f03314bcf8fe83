SELECT datetime, nullif(exchange, '') AS exchange, nullif(trader, '') AS trader, traderid,
       nullif(domain, '') AS domain, nullif(country, '') AS country, nullif(device, '') AS device,
       requests, bids, timeouts, revenue, avgtime
FROM bid_feed
