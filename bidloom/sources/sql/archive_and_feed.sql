SELECT * EXCLUDE (avgtime), avgtime
FROM (SELECT * FROM bid_feed UNION ALL BY NAME SELECT * FROM archive_as_text)
