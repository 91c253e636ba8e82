-- The drop and SKU of every raw row of the four daily feeds.
SELECT 'transactions' AS feed, 'transactions' AS table_name, drop_date, sku FROM pos_transactions
UNION ALL SELECT 'movements', 'inv_movements', drop_date, sku FROM inv_movements
UNION ALL SELECT 'costs', 'cost_master', drop_date, sku FROM cost_master
UNION ALL SELECT 'snapshots', 'inventory_snapshot', drop_date, sku FROM inventory_snapshot
