SELECT reconciliation_date, sku, warehouse_id,
    o.derived_qty AS old_derived_qty, n.derived_qty AS new_derived_qty,
    o.reported_qty AS old_reported_qty, n.reported_qty AS new_reported_qty,
    o.alert_reason AS old_alert_reason, n.alert_reason AS new_alert_reason
FROM reconciliation_states o
JOIN stock_reconciliation_refresh n USING (reconciliation_date, sku, warehouse_id)
WHERE o.state = 'old'
    AND (o.derived_qty <> n.derived_qty OR o.reported_qty IS DISTINCT FROM n.reported_qty)
