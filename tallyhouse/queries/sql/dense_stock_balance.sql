SELECT day AS reconciliation_date, sku, warehouse_id, balance AS derived_qty
FROM every_day_balance
WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-04-15'
