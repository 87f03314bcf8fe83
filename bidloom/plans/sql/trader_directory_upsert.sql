SELECT traderid, first(trader ORDER BY datetime DESC, trader) FILTER (trader <> '') AS trader,
       min(datetime) AS first_seen, max(datetime) AS last_seen, count(*) AS records
FROM clean_bids
WHERE datetime IS NOT NULL AND traderid IS NOT NULL
GROUP BY traderid
