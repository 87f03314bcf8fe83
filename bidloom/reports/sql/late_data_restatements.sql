SELECT strftime(datetime, '%Y-%m-%d') AS day, exchange,
       count(*) FILTER (late) AS late_records,
       coalesce(sum(bids) FILTER (NOT late), 0)::BIGINT AS published_bids,
       coalesce(sum(bids), 0)::BIGINT AS final_bids,
       max(arrived_at) AS last_arrived_at
FROM (SELECT *, arrived_at > date_trunc('day', datetime) + INTERVAL 1 DAY AS late FROM clean_bids)
GROUP BY ALL
HAVING late_records > 0
