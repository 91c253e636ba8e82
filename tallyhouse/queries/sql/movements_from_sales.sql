SELECT DISTINCT ON (transaction_id) transaction_id AS reference_id,
    transaction_date AS movement_date, sku, ifnull(home_warehouse_id, 'WH001') AS warehouse_id,
    if(t.quantity > 0, 'sale_out', 'receipt') AS movement_type, -t.quantity::BIGINT AS quantity
FROM clean_transactions t LEFT JOIN store_dim_upsert USING (store_id)
WHERE t.quantity <> 0
ORDER BY drop_date
