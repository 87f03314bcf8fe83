SELECT exchange, wait_minutes,
       count(*) FILTER (arrived_at <= date_trunc('hour', datetime) + to_minutes(60 + wait_minutes))
           AS arrived,
       count(*) AS records,
       arrived / records AS completeness
FROM (SELECT *, unnest([0, 15, 60, 120, 360, 1440, 4320]) AS wait_minutes FROM bid_feed)
WHERE datetime IS NOT NULL
GROUP BY exchange, wait_minutes
