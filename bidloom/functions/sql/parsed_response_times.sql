SELECT avg_time AS text, try_cast(avg_time AS DOUBLE) AS value
FROM bid_records
