SELECT reconciliation_date, warehouse_id, count(*) AS alert_positions,
    count(*) - count(unit_cost) AS uncosted_positions,
    sum(greatest(derived_qty - reported_qty, 0))::BIGINT AS short_units,
    sum(greatest(reported_qty - derived_qty, 0))::BIGINT AS surplus_units,
    sum(greatest((derived_qty - reported_qty) * unit_cost, 0)) AS short_value,
    sum(greatest((reported_qty - derived_qty) * unit_cost, 0)) AS surplus_value
FROM stock_reconciliation_refresh r
LEFT JOIN cost_versions v
    ON v.sku = r.sku AND reconciliation_date BETWEEN effective_from AND effective_to - 1
WHERE alert_flag
GROUP BY ALL
