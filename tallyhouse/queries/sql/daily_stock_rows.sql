-- The movements and reports that the daily load adds.
SELECT c.feed, c.drop_date, c.sku, site_id AS warehouse_id, day, quantity, snapshot_taken_at,
    snapshot_source
FROM daily_candidates c
LEFT JOIN timed_snapshots s ON c.feed = 'snapshots' AND s.row_id = c.row_id
WHERE added AND c.feed <> 'transactions'
