SELECT exchange, device, len(times) AS records,
       times[(50 * len(times) + 99) // 100] AS p50,
       times[(95 * len(times) + 99) // 100] AS p95,
       times[(99 * len(times) + 99) // 100] AS p99
FROM (
    SELECT exchange, device, list(avg_time ORDER BY avg_time) AS times
    FROM clean_bids
    WHERE isfinite(avg_time)
    GROUP BY ALL
)
