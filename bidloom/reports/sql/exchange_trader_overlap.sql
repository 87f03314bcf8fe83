WITH members AS (
    SELECT exchange, traderid, count(*) OVER (PARTITION BY exchange) AS traders
    FROM (SELECT DISTINCT exchange, traderid FROM bid_records WHERE traderid IS NOT NULL)
)
SELECT a.exchange AS exchange_a, b.exchange AS exchange_b,
       a.traders AS traders_a, b.traders AS traders_b, count(*) AS shared_traders,
       count(*) / (a.traders + b.traders - count(*)) AS overlap
FROM members AS a
JOIN members AS b ON a.traderid = b.traderid AND a.exchange < b.exchange
GROUP BY a.exchange, b.exchange, a.traders, b.traders
