SELECT drop_date, count(*) AS raw_rows,
    list_filter(['costs', 'movements', 'snapshots', 'transactions'],
        lambda name: NOT list_contains(list(DISTINCT feed), name)) AS missing_feeds,
    count(DISTINCT feed) = 4 AS is_ready
FROM raw_rows
GROUP BY drop_date
