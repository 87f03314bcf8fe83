SELECT source, strftime(datetime, '%Y-%m-%d') AS day,
       count(*) AS records, sum(bids)::BIGINT AS bids, sum(revenue) AS revenue
FROM delivered_records
WHERE corrupt_record IS NULL
GROUP BY ALL
