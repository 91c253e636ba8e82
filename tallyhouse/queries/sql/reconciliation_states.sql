-- The reconciliation mart twice: over all drops ('new') and without the latest one ('old').
WITH facts AS (
    SELECT drop_date, sku, warehouse_id, movement_date AS day, quantity FROM movement_fact_load
    UNION ALL BY NAME
    SELECT drop_date, sku, warehouse_id, snapshot_date AS day, reported_qty, snapshot_source,
        snapshot_taken_at
    FROM snapshot_bridge_load),
seen AS (
    SELECT 'new' AS state, * FROM facts
    UNION ALL
    SELECT 'old', * FROM facts WHERE drop_date < (SELECT max(drop_date) FROM facts)),
bounds AS (
    SELECT state, min(day) AS first_day, max(day) AS last_day,
        max(day) FILTER (quantity IS NOT NULL) - 90 AS recent_since
    FROM seen GROUP BY state),
grid AS (
    SELECT state, sku, warehouse_id,
        first_day + unnest(range(last_day - first_day + 1))::INTEGER AS day
    FROM (
        SELECT DISTINCT state, sku, warehouse_id, first_day, last_day
        FROM seen JOIN bounds USING (state)
        WHERE quantity IS NOT NULL AND day >= recent_since)),
balances AS (
    SELECT state, sku, warehouse_id, day,
        sum(sum(quantity)) OVER (PARTITION BY state, sku, warehouse_id ORDER BY day)::BIGINT
            AS balance
    FROM grid LEFT JOIN seen USING (state, sku, warehouse_id, day)
    GROUP BY state, sku, warehouse_id, day),
reports AS (
    SELECT DISTINCT ON (state, sku, warehouse_id, day) *
    FROM seen WHERE reported_qty IS NOT NULL
    ORDER BY snapshot_taken_at DESC, snapshot_source DESC)
SELECT state, day AS reconciliation_date, sku, warehouse_id, ifnull(balance, 0) AS derived_qty,
    reported_qty, snapshot_source,
    ifnull(abs(derived_qty - reported_qty), 0) AS abs_variance,
    (round(abs_variance * 10000 / nullif(abs(reported_qty::BIGINT), 0)) / 10000)
        ::DECIMAL(18, 4) AS pct_variance,
    ifnull(abs_variance > 5 AND pct_variance > 0.03, false) AS alert_flag,
    CASE WHEN alert_flag THEN 'variance_above_threshold'
         WHEN reported_qty IS NULL THEN 'no_erp_snapshot' ELSE 'reconciled' END AS alert_reason
FROM balances
LEFT JOIN reports USING (state, sku, warehouse_id, day)
