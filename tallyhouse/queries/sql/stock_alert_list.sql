SELECT reconciliation_date, sku, product_name, category, warehouse_id, store_name AS warehouse_name,
    derived_qty, reported_qty, abs_variance, pct_variance, alert_reason
FROM stock_reconciliation_refresh
JOIN product_dim_upsert USING (sku)
JOIN store_dim_upsert ON store_id = warehouse_id
WHERE alert_flag
