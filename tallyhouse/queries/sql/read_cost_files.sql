SELECT file_id, line_no,
    f[1] AS sku,
    f[2] AS supplier_id,
    try_cast(f[3] AS DECIMAL(10, 4)) AS unit_cost,
    f[4] AS currency,
    f[5] AS uom,
    CASE WHEN regexp_full_match(f[6], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
          AND f[6] NOT LIKE '0000%'
         THEN try_strptime(f[6], '%Y-%m-%d %H:%M:%S') END AS extracted_at
FROM upload_lines
WHERE feed = 'costs' AND len(f) = 6
    AND header = 'sku,supplier_id,unit_cost,currency,uom,extracted_at'
    AND (f[3] IS NULL
        OR regexp_full_match(f[3], '-?\d+(\.\d{1,4}0*)?') AND unit_cost IS NOT NULL)
