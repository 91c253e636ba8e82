WITH counted(table_name, rows_checked, finding) AS (
    SELECT 'pos_transactions', count(*), unnest([
        ('transaction_id', 'not_null', count(*) - count(transaction_id)),
        ('transaction_date', 'not_null', count(*) - count(transaction_date)),
        ('store_id', 'not_null', count(*) - count(store_id)),
        ('sku', 'not_null', count(*) - count(sku)),
        ('quantity', 'not_null', count(*) - count(quantity)),
        ('unit_price', 'not_null', count(*) - count(unit_price)),
        ('quantity', 'not_zero', count(*) FILTER (quantity = 0))])
    FROM pos_transactions
    UNION ALL
    SELECT 'inv_movements', count(*), unnest([
        ('movement_id', 'not_null', count(*) - count(movement_id)),
        ('movement_date', 'not_null', count(*) - count(movement_date)),
        ('sku', 'not_null', count(*) - count(sku)),
        ('warehouse_id', 'not_null', count(*) - count(warehouse_id)),
        ('movement_type', 'not_null', count(*) - count(movement_type)),
        ('quantity', 'not_null', count(*) - count(quantity)),
        ('quantity', 'not_zero', count(*) FILTER (quantity = 0)),
        ('movement_type', 'in_list', count(*) FILTER (movement_type NOT IN
            ('receipt', 'sale_out', 'transfer_in', 'transfer_out', 'adjustment')))])
    FROM inv_movements
    UNION ALL
    SELECT 'inventory_snapshot', count(*), unnest([
        ('snapshot_date', 'not_null', count(*) - count(snapshot_date)),
        ('sku', 'not_null', count(*) - count(sku)),
        ('warehouse_id', 'not_null', count(*) - count(warehouse_id)),
        ('reported_qty', 'not_null', count(*) - count(reported_qty)),
        ('snapshot_source', 'not_null', count(*) - count(snapshot_source)),
        ('snapshot_taken_at', 'not_null', count(*) - count(snapshot_taken_at))])
    FROM inventory_snapshot
    UNION ALL
    SELECT 'cost_master', count(*), unnest([
        ('sku', 'not_null', count(*) - count(sku)),
        ('supplier_id', 'not_null', count(*) - count(supplier_id)),
        ('unit_cost', 'not_null', count(*) - count(unit_cost)),
        ('unit_cost', 'positive', count(*) FILTER (unit_cost <= 0))])
    FROM cost_master
    UNION ALL
    SELECT 'store_master', count(*), unnest([
        ('store_id', 'not_null', count(*) - count(store_id)),
        ('store_type', 'in_list', count(*) FILTER (store_type NOT IN ('Physical', 'Online')))])
    FROM store_master)
SELECT table_name, finding[1] AS column_name, finding[2] AS rule_name, rows_checked,
    finding[3] AS violations
FROM counted
