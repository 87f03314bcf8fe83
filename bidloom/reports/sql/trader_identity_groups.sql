WITH RECURSIVE names AS (
    SELECT DISTINCT traderid, nullif(lower(trim(trader, ' ')), '') AS name
    FROM bid_records
    WHERE traderid IS NOT NULL
),
reachable AS (
    SELECT traderid, traderid AS other FROM names
    UNION
    SELECT reachable.traderid, far.traderid
    FROM reachable
    JOIN names AS near ON near.traderid = reachable.other
    JOIN names AS far ON far.name = near.name
),
members AS (SELECT traderid, min(other) AS group_id FROM reachable GROUP BY ALL),
firms AS (
    SELECT group_id, count(DISTINCT traderid) AS group_size,
           coalesce(sum(bids), 0)::BIGINT AS group_bids
    FROM members JOIN bid_records USING (traderid)
    GROUP BY ALL
)
SELECT traderid, group_id, group_size, group_bids
FROM members JOIN firms USING (group_id)
