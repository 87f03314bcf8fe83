SELECT datetime AS text, strftime(try_cast(trim(datetime) AS TIMESTAMPTZ), '%Y-%m-%d') AS day
FROM bid_records
