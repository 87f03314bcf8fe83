WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY exchange) AS exchange_records,
           count(*) OVER (PARTITION BY device) AS device_records
    FROM clean_bids
),
respelled AS (
    SELECT * REPLACE (
        first(exchange) OVER (PARTITION BY lower(nfc_normalize(trim(exchange, ' ')))
                              ORDER BY exchange_records DESC, exchange) AS exchange,
        first(device) OVER (PARTITION BY lower(nfc_normalize(trim(device, ' ')))
                            ORDER BY device_records DESC, device) AS device
    )
    FROM counted
)
SELECT strftime(datetime, '%Y-%m-%d') AS day, exchange, device,
       sum(requests)::BIGINT AS requests, sum(bids)::BIGINT AS bids,
       sum(timeouts)::BIGINT AS timeouts, sum(revenue) AS revenue, avg(avg_time) AS avg_time
FROM respelled
GROUP BY day, exchange, device
