SELECT row_number() OVER (ORDER BY reconciliation_date, sku, warehouse_id)::INTEGER AS sample_no,
    'WARNING' AS alert_severity, 'stock_reconciliation_variance' AS alert_type,
    'mart.stock_reconciliation' AS affected_table, count(*) OVER () AS affected_rows,
    reconciliation_date, sku, warehouse_id, derived_qty, reported_qty, abs_variance, pct_variance
FROM stock_reconciliation_refresh
WHERE alert_flag
QUALIFY sample_no <= 10
