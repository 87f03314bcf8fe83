WITH fields AS (
    SELECT arrived_at, entry.key AS field, arg_max(entry.type, entry.id) AS type
    FROM (SELECT *, try_cast(line_text AS JSON) AS object FROM bid_json_lines),
         json_each(object) AS entry
    WHERE json_type(object) = 'OBJECT'
    GROUP BY file_id, line_no, arrived_at, entry.key
)
SELECT field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS kind,
       count(*) AS records, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       field IN ('dateTime', 'exchange', 'trader', 'traderId', 'domain', 'country', 'device',
                 'requests', 'bids', 'timeouts', 'revenue', 'avg_time') AS expected
FROM fields
GROUP BY ALL
