SELECT row_id AS movement_key, movement_id, drop_date, movement_date,
    strftime(movement_date, '%Y%m%d')::INTEGER AS date_key,
    sku, product_key, warehouse_id, store_key AS warehouse_key,
    movement_type, quantity, reference_id, notes
FROM clean_movements
JOIN product_dim_upsert USING (sku)
JOIN store_dim_upsert ON store_id = warehouse_id
WHERE row_id IN (SELECT row_id FROM load_outcomes WHERE feed = 'movements' AND reason IS NULL)
