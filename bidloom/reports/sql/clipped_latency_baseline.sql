WITH RECURSIVE passes AS (
    SELECT exchange, device, count(*) AS records, 0 AS rounds, list(avg_time) AS times
    FROM clean_bids
    WHERE isfinite(avg_time)
    GROUP BY exchange, device
    UNION ALL
    SELECT exchange, device, records, rounds + 1, remaining
    FROM (
        SELECT *, [time FOR time IN times IF abs(time - mean) <= reach] AS remaining
        -- A value exactly on the limit stays, whatever floating-point error makes of it.
        FROM (SELECT *, list_avg(times) AS mean, (3 + 1e-12) * list_stddev_pop(times) AS reach
              FROM passes)
    )
    WHERE rounds < 10 AND len(remaining) < len(times)
)
SELECT exchange, device, records, len(times) AS kept, rounds,
       list_avg(times) AS mean_time, list_stddev_pop(times) AS stddev_time
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY exchange, device)
