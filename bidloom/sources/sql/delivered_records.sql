-- The clean records of all four delivery formats. "fields" lists a record's twelve texts in order.
WITH json_documents AS (
    SELECT if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document]) AS objects
    FROM (SELECT try_cast(file_text AS JSON) AS document FROM bid_json_files)
    WHERE document IS NOT NULL
),
json_objects AS (
    SELECT 'json' AS source, unnest(objects) AS object, NULL AS corrupt_record
    FROM json_documents
    WHERE list_bool_and([coalesce(json_type(item) = 'OBJECT', false) FOR item IN objects])
    UNION ALL
    SELECT 'jsonl', if(is_object, value, NULL), if(is_object, NULL, line_text)
    FROM (
        SELECT line_text, try_cast(line_text AS JSON) AS value,
               json_type(value) = 'OBJECT' AS is_object
        FROM bid_json_lines
        WHERE trim(line_text, ' ') <> ''
    )
),
names AS (
    SELECT ['dateTime', 'exchange', 'trader', 'traderId', 'domain', 'country', 'device',
            'requests', 'bids', 'timeouts', 'revenue', 'avg_time'] AS names
),
xml_rows AS (
    SELECT [
        regexp_extract_all(split_part(split_part(element, '<' || name || '>', 2), '<', 1),
                           '&[^;]+;|[^&]+')
        FOR name IN names
    ] AS pieces_of_fields
    FROM names, (
        SELECT unnest(regexp_extract_all(file_text, '(?s)<row( [^>]*)?(/>|>.*?</row>)')) AS element
        FROM bid_xml_files
    )
),
texts AS (
    SELECT source, [json_extract_string(object, name) FOR name IN names] AS fields, corrupt_record
    FROM json_objects, names
    UNION ALL
    SELECT 'xml', [
        nullif(trim(array_to_string([
            CASE WHEN piece LIKE '&#%' THEN chr(replace(piece[3:-2], 'x', '0x')::INT)
                 ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>',
                                    '&quot;': '"', '&apos;': ''''}[piece], piece) END
            FOR piece IN pieces
        ], ''), E' \t\r\n'), '')
        FOR pieces IN pieces_of_fields
    ], NULL
    FROM xml_rows
    UNION ALL
    SELECT 'csv', [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(\\"|[^"])*"|[^,]*)', 1)
    ], NULL
    FROM bid_csv_lines
    WHERE trim(line_text, ' ') <> ''
)
SELECT source,
       try_cast(trim(fields[1]) AS TIMESTAMPTZ) AS datetime,
       fields[2] AS exchange, fields[3] AS trader, integers[4] AS traderid,
       fields[5] AS domain, fields[6] AS country, fields[7] AS device,
       integers[8] AS requests, integers[9] AS bids, integers[10] AS timeouts,
       try_cast(if(source = 'csv', fields[11], split_part(fields[11], '$', -1)) AS DOUBLE)
           AS revenue,
       try_cast(fields[12] AS DOUBLE) AS avg_time,
       corrupt_record
FROM (
    SELECT *, [try_cast(regexp_extract(field, '^ *[+-]?\d+ *$') AS BIGINT) FOR field IN fields]
                  AS integers
    FROM texts
)
