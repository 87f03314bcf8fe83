SELECT 'json' AS source, count(*) AS records FROM delivered_records AS d WHERE d.source = 'json'
UNION ALL
SELECT 'xml', count(*) FROM delivered_records WHERE source = 'xml'
UNION ALL
SELECT 'table', count(*) FROM bid_records
