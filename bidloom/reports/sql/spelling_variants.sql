WITH spellings AS (
    SELECT field, spelling, count(*) AS records
    FROM (UNPIVOT bid_records ON exchange, domain, country, device INTO NAME field VALUE spelling)
    GROUP BY field, spelling
)
SELECT *, first(spelling) OVER word AS usual_spelling, first(records) OVER word AS usual_records
FROM spellings
WINDOW word AS (
    PARTITION BY field, lower(nfc_normalize(trim(spelling, ' '))) ORDER BY records DESC, spelling
)
QUALIFY spelling <> usual_spelling
