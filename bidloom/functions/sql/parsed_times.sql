SELECT datetime AS text, try_cast(trim(datetime) AS TIMESTAMPTZ) AS value
FROM bid_records
