SELECT *
FROM normalised_snapshots
WHERE COLUMNS(['snapshot_date', 'sku', 'warehouse_id', 'reported_qty']) IS NOT NULL
