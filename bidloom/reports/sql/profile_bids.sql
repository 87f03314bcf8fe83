WITH counts AS (
    SELECT 'raw' AS measure, count(COLUMNS(* EXCLUDE (load_id, arrived_at))) FROM bid_records
    UNION ALL
    SELECT 'clean', count(COLUMNS(* EXCLUDE (load_id, arrived_at))) FROM clean_bids
    UNION ALL
    SELECT 'distinct', count(DISTINCT COLUMNS(* EXCLUDE (load_id, arrived_at))) FROM clean_bids
)
SELECT field, records,
       records - max(n) FILTER (measure = 'raw') AS missing,
       max(n) FILTER (measure = 'raw') - max(n) FILTER (measure = 'clean') AS unreadable,
       max(n) FILTER (measure = 'distinct') AS distinct_values
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (measure)) INTO NAME field VALUE n),
     (SELECT count(*) AS records FROM bid_records)
GROUP BY field, records
