SELECT file_id, line_no,
    f[1] AS snapshot_date,
    f[2] AS sku,
    f[3] AS warehouse_id,
    try_cast(f[4] AS INTEGER) AS reported_qty,
    f[5] AS snapshot_source,
    f[6] AS snapshot_taken_at
FROM upload_lines
WHERE feed = 'snapshots' AND len(f) = 6
    AND header = 'snapshot_date,sku,warehouse_id,reported_qty,snapshot_source,snapshot_taken_at'
    AND (f[4] IS NULL
        OR regexp_full_match(f[4], '-?\d+') AND reported_qty IS NOT NULL)
