SELECT file_id, line_no,
    f[1] AS movement_id,
    f[2] AS movement_date,
    f[3] AS sku,
    f[4] AS warehouse_id,
    f[5] AS movement_type,
    try_cast(f[6] AS INTEGER) AS quantity,
    f[7] AS reference_id,
    f[8] AS notes
FROM upload_lines
WHERE feed = 'movements' AND len(f) = 8
    AND header = 'movement_id,movement_date,sku,warehouse_id,'
        || 'movement_type,quantity,reference_id,notes'
    AND (f[6] IS NULL
        OR regexp_full_match(f[6], '-?\d+') AND quantity IS NOT NULL)
