SELECT * REPLACE (
    decode(exchange) AS exchange, decode(trader) AS trader,
    decode(domain) AS domain, decode(country) AS country
)
FROM bid_archive
