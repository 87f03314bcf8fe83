SELECT report, label, count(*) AS records, sum(bids)::BIGINT AS bids, sum(revenue) AS revenue
FROM (
    SELECT unnest(['exchange', 'device', 'day']) AS report,
           unnest([exchange, device, strftime(datetime, '%Y-%m-%d')]) AS label,
           bids, revenue
    FROM clean_bids
)
GROUP BY ALL
