-- Clean reported stock with its time read.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(snapshot_taken_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
          AND snapshot_taken_at NOT LIKE '0000%'
         THEN try_strptime(snapshot_taken_at, '%Y-%m-%d %H:%M:%S') END AS snapshot_taken_at)
FROM clean_snapshots
