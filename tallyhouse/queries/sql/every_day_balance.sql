-- The stock of every pair that ever moved, on every day of the calendar.
SELECT sku, warehouse_id, day,
    ifnull(sum(daily_qty) OVER so_far, 0)::BIGINT AS balance,
    count(daily_qty) OVER so_far > 0 AS has_moved
FROM (
    SELECT sku, warehouse_id, DATE '2026-01-01' + unnest(range(365))::INTEGER AS day
    FROM stock_on_hand)
LEFT JOIN (SELECT *, movement_date AS day FROM running_stock_balance) USING (sku, warehouse_id, day)
WINDOW so_far AS (PARTITION BY sku, warehouse_id ORDER BY day)
