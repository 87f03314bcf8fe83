WITH daily AS (
    SELECT traderid, first(trader ORDER BY datetime DESC, trader) AS trader,
           datetime::DATE AS valid_from
    FROM clean_bids
    WHERE traderid IS NOT NULL AND datetime IS NOT NULL AND trader <> ''
    GROUP BY traderid, valid_from
),
changes AS (
    FROM daily
    QUALIFY trader IS DISTINCT FROM lag(trader) OVER (PARTITION BY traderid ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY traderid ORDER BY valid_from) AS valid_until
FROM changes
