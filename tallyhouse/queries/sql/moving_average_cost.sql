WITH RECURSIVE receipts AS (
    SELECT r.sku, warehouse_id, received, greatest(running_balance - daily_qty, 0) AS held,
        unit_cost::DOUBLE AS cost,
        row_number() OVER (PARTITION BY r.sku, warehouse_id ORDER BY movement_date) AS step
    FROM (
        SELECT sku, warehouse_id, movement_date, sum(quantity) AS received
        FROM movement_fact_load WHERE movement_type = 'receipt' GROUP BY ALL) r
    JOIN running_stock_balance USING (sku, warehouse_id, movement_date)
    JOIN cost_versions v
        ON v.sku = r.sku AND movement_date BETWEEN effective_from AND effective_to - 1),
averages AS (
    SELECT sku, warehouse_id, step, cost AS average FROM receipts WHERE step = 1
    UNION ALL
    SELECT r.sku, r.warehouse_id, r.step, (held * average + received * cost) / (held + received)
    FROM averages a
    JOIN receipts r ON r.sku = a.sku AND r.warehouse_id = a.warehouse_id AND r.step = a.step + 1)
SELECT sku, warehouse_id, on_hand, arg_max(average, step) AS average_cost,
    on_hand * arg_max(average, step) AS stock_value
FROM stock_on_hand LEFT JOIN averages USING (sku, warehouse_id)
GROUP BY sku, warehouse_id, on_hand
