-- The clean rows of all three facts in one shape, with whether each obeys its fact's rules.
SELECT 'transactions' AS feed, row_id, drop_date, transaction_date AS day, sku,
    store_id AS site_id, [transaction_id] AS key, quantity,
    coalesce(quantity <> 0 AND unit_price IS NOT NULL, false) AS obeys
FROM clean_transactions
UNION ALL
SELECT 'movements', row_id, drop_date, movement_date, sku, warehouse_id, [movement_id], quantity,
    CASE WHEN movement_type IN ('receipt', 'transfer_in') THEN quantity > 0
         WHEN movement_type IN ('sale_out', 'transfer_out') THEN quantity < 0
         ELSE movement_type = 'adjustment' AND quantity <> 0 END
FROM clean_movements
UNION ALL
SELECT 'snapshots', row_id, drop_date, snapshot_date, sku, warehouse_id,
    [snapshot_date::VARCHAR, sku, warehouse_id, snapshot_source], reported_qty,
    snapshot_source IS NOT NULL AND snapshot_taken_at IS NOT NULL
FROM timed_snapshots
