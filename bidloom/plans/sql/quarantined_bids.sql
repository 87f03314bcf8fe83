SELECT *, concat_ws(',',
    if(try_cast(trim(datetime) AS TIMESTAMPTZ) IS NULL, 'bad_time', NULL),
    if(isfinite(try_cast(split_part(revenue, '$', -1) AS DOUBLE)), NULL, 'bad_revenue'),
    if(isfinite(try_cast(avg_time AS DOUBLE)), NULL, 'bad_avg_time'),
    if(exchange <> '', NULL, 'no_exchange'),
    if(requests >= 0 AND bids >= 0 AND timeouts >= 0, NULL, 'bad_count'),
    if(bids > requests OR timeouts > requests, 'over_requests', NULL)
) AS reasons
FROM bid_records
WHERE reasons <> ''
