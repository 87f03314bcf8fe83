SELECT grouping(day, exchange, device)::INT AS rolled_up, day, exchange, device,
       sum(requests)::BIGINT AS requests, sum(bids)::BIGINT AS bids,
       sum(timeouts)::BIGINT AS timeouts, sum(revenue) AS revenue, avg(avg_time) AS avg_time
FROM (SELECT *, strftime(datetime, '%Y-%m-%d') AS day FROM clean_bids)
GROUP BY CUBE (day, exchange, device)
HAVING count(*) > 0
