-- The reconciliation mart after each run of the daily load, built in full every time.
WITH seen AS (
    SELECT g.drop_date AS run, s.*
    FROM staging_quality_gate g JOIN daily_stock_rows s ON s.drop_date <= g.drop_date
    WHERE passed),
bounds AS (
    SELECT run, min(day) AS first_day, max(day) AS last_day,
        max(day) FILTER (feed = 'movements') - 90 AS recent_since
    FROM seen GROUP BY run),
moved AS (
    SELECT run, sku, warehouse_id, day, sum(quantity) AS quantity
    FROM seen WHERE feed = 'movements' GROUP BY ALL),
reports AS (
    SELECT DISTINCT ON (run, sku, warehouse_id, day) run, sku, warehouse_id, day,
        quantity::BIGINT AS reported_qty
    FROM seen WHERE feed = 'snapshots'
    ORDER BY snapshot_taken_at DESC, snapshot_source DESC),
grid AS (
    SELECT run, sku, warehouse_id,
        first_day + unnest(range(last_day - first_day + 1))::INTEGER AS day
    FROM (
        SELECT DISTINCT run, sku, warehouse_id, first_day, last_day
        FROM moved JOIN bounds USING (run) WHERE day >= recent_since)),
balances AS (
    SELECT run, sku, warehouse_id, day,
        sum(ifnull(quantity, 0)) OVER (PARTITION BY run, sku, warehouse_id ORDER BY day) AS balance
    FROM grid LEFT JOIN moved USING (run, sku, warehouse_id, day))
SELECT run, day, sku, warehouse_id, ifnull(abs(balance - reported_qty), 0) AS abs_variance,
    ifnull(abs_variance > 5 AND round(abs_variance * 10000 / nullif(abs(reported_qty), 0)) > 300,
        false) AS flagged
FROM balances LEFT JOIN reports USING (run, sku, warehouse_id, day)
