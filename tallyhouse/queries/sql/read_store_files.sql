SELECT file_id, line_no,
    f[1] AS store_id,
    f[2] AS store_name,
    f[3] AS region,
    f[4] AS store_type,
    ifnull(lower(f[5]) IN ('true', '1', 'yes'), false) AS is_warehouse,
    f[6] AS home_warehouse_id,
    CASE WHEN regexp_full_match(f[7], '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}')
          AND f[7] NOT LIKE '%0000%'
         THEN try_strptime(f[7], ['%Y-%m-%d', '%d/%m/%Y'])::DATE END AS open_date
FROM upload_lines
WHERE feed = 'stores' AND len(f) = 7
    AND header = 'store_id,store_name,region,store_type,is_warehouse,home_warehouse_id,open_date'
