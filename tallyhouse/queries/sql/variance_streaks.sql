WITH reports AS (
    SELECT *,
        row_number() OVER (PARTITION BY sku, warehouse_id ORDER BY reconciliation_date DESC) AS age,
        row_number() OVER (
            PARTITION BY sku, warehouse_id, alert_flag ORDER BY reconciliation_date DESC)
            AS like_age
    FROM stock_reconciliation_refresh
    WHERE snapshot_source IS NOT NULL)
SELECT sku, warehouse_id, min(reconciliation_date) AS start_date,
    max(reconciliation_date) AS end_date, count(*) AS alert_days,
    max(abs_variance) AS max_abs_variance,
    arg_min(reported_qty - derived_qty, age) AS last_difference, min(age) = 1 AS is_ongoing
FROM reports
WHERE alert_flag
GROUP BY sku, warehouse_id, age - like_age
