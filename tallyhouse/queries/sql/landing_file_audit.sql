WITH good AS (
    SELECT file_id FROM read_transaction_files
    UNION ALL SELECT file_id FROM read_movement_files
    UNION ALL SELECT file_id FROM read_cost_files
    UNION ALL SELECT file_id FROM read_snapshot_files
    UNION ALL SELECT file_id FROM read_store_files
    UNION ALL SELECT file_id FROM read_catalog_files),
files AS (
    SELECT *, CASE feed
        WHEN 'transactions' THEN 'transaction_id,transaction_date,store_id,sku,'
            || 'quantity,unit_price,total_amount,customer_id,payment_method'
        WHEN 'movements' THEN 'movement_id,movement_date,sku,warehouse_id,'
            || 'movement_type,quantity,reference_id,notes'
        WHEN 'costs' THEN 'sku,supplier_id,unit_cost,currency,'
            || 'uom,extracted_at'
        WHEN 'snapshots' THEN 'snapshot_date,sku,warehouse_id,reported_qty,'
            || 'snapshot_source,snapshot_taken_at'
        WHEN 'stores' THEN 'store_id,store_name,region,store_type,'
            || 'is_warehouse,home_warehouse_id,open_date' END AS header
    FROM landing_files),
judged AS (
    SELECT file_id, feed,
        CASE WHEN header IS NULL AND feed <> 'products' THEN 'unknown_feed'
             WHEN ifnull(content, '') = '' THEN 'empty'
             WHEN regexp_matches(content, '^\x{FEFF}?' || header || '(\r?\n|$)')
                 OR file_id IN (SELECT file_id FROM catalog_documents) THEN 'ok'
             ELSE 'refused' END AS status,
        if(content <> '', nullif(min(file_id) OVER (PARTITION BY feed, content), file_id), NULL)
            AS copy_of,
        (SELECT count(*) FROM good WHERE good.file_id = files.file_id) AS good_records,
        (SELECT count(*) FROM upload_lines l WHERE l.file_id = files.file_id) AS data_lines
    FROM files)
SELECT file_id, feed, status, good_records,
    if(status = 'ok' AND feed <> 'products', data_lines - good_records, 0) AS malformed_records,
    copy_of
FROM judged
