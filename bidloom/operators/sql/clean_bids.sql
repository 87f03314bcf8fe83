SELECT * REPLACE (
    try_cast(trim(datetime) AS TIMESTAMPTZ) AS datetime,
    try_cast(split_part(revenue, '$', -1) AS DOUBLE) AS revenue,
    try_cast(avg_time AS DOUBLE) AS avg_time
)
FROM bid_records
