WITH json_files AS (
    SELECT *, try_cast(file_text AS JSON) AS document,
           if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document]) AS items,
           len([item FOR item IN items IF json_type(item) = 'OBJECT']) = len(items) AS whole
    FROM bid_json_files
),
files AS (
    SELECT 'json' AS source, file_name, arrived_at, file_text, whole,
           if(whole, len(items), 0) AS records
    FROM json_files
    UNION ALL
    SELECT 'xml', file_name, arrived_at, file_text,
           regexp_matches(file_text, '(</rows>|<rows/>)\s*$'),
           len(regexp_extract_all(file_text, '</row>|<row( [^>]*)?/>'))
    FROM bid_xml_files
)
SELECT source, file_name,
       CASE WHEN regexp_full_match(file_text, '\s*') THEN 'empty' WHEN NOT whole THEN 'broken'
            WHEN records = 0 THEN 'no_records' ELSE 'intact' END AS status,
       records::INT AS records, count(*) AS deliveries,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM files
GROUP BY source, file_name, file_text, whole, records
HAVING status <> 'intact' OR deliveries > 1
