WITH known AS (SELECT * FROM load_outcomes WHERE ifnull(reason, '') NOT LIKE 'unknown%'),
verdicts AS (
    SELECT feed, drop_date, count(row_id) AS candidates,
        count(*) FILTER (NOT obeys) AS violations
    FROM (SELECT DISTINCT feed, drop_date FROM raw_rows WHERE feed <> 'costs')
    LEFT JOIN known USING (feed, drop_date)
    GROUP BY ALL),
first_drops AS (
    SELECT feed, key, min(drop_date) AS drop_date
    FROM known JOIN verdicts USING (feed, drop_date)
    WHERE violations = 0
    GROUP BY ALL)
SELECT feed, drop_date, candidates, violations, violations = 0 AS accepted, count(key) AS rows_added
FROM verdicts LEFT JOIN first_drops USING (feed, drop_date)
GROUP BY ALL
