SELECT row_id AS snapshot_key, snapshot_date,
    strftime(snapshot_date, '%Y%m%d')::INTEGER AS date_key,
    sku, product_key, warehouse_id, store_key AS warehouse_key,
    snapshot_source, reported_qty, snapshot_taken_at, drop_date
FROM timed_snapshots
JOIN product_dim_upsert USING (sku)
JOIN store_dim_upsert ON store_id = warehouse_id
WHERE row_id IN (SELECT row_id FROM load_outcomes WHERE feed = 'snapshots' AND reason IS NULL)
