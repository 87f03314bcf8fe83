SELECT revenue AS text, try_cast(split_part(revenue, '$', -1) AS DOUBLE) AS value
FROM bid_records
