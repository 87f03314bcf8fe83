SELECT traderid, total_bids, row_number() OVER ranking AS place,
       (sum(total_bids) OVER ranking)::BIGINT AS cumulative_bids,
       if(sum(total_bids) OVER () > 0, cumulative_bids / sum(total_bids) OVER (), NULL)
           AS cumulative_share
FROM (
    SELECT traderid, sum(bids)::BIGINT AS total_bids
    FROM bid_records
    WHERE traderid IS NOT NULL AND bids IS NOT NULL
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY total_bids DESC, traderid)
