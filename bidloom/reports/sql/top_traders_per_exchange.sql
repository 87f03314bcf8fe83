SELECT exchange, traderid,
       (row_number() OVER (venue ORDER BY total_bids DESC, traderid))::INT AS place,
       total_bids,
       if(sum(total_bids) OVER venue > 0, total_bids / sum(total_bids) OVER venue, NULL) AS share
FROM (
    SELECT exchange, traderid, sum(bids)::BIGINT AS total_bids
    FROM bid_records
    WHERE traderid IS NOT NULL AND bids IS NOT NULL
    GROUP BY ALL
)
WINDOW venue AS (PARTITION BY exchange)
QUALIFY place <= 10
