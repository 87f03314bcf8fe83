SELECT field, regexp_replace(text, '[0-9]+', '9', 'g') AS form, count(*) AS records,
       min(text) AS example
FROM (
    SELECT 'datetime' AS field, datetime AS text
    FROM bid_records WHERE try_cast(trim(datetime) AS TIMESTAMPTZ) IS NULL
    UNION ALL
    SELECT 'revenue', revenue
    FROM bid_records WHERE try_cast(split_part(revenue, '$', -1) AS DOUBLE) IS NULL
    UNION ALL
    SELECT 'avg_time', avg_time
    FROM bid_records WHERE try_cast(avg_time AS DOUBLE) IS NULL
)
WHERE text IS NOT NULL
GROUP BY field, form
