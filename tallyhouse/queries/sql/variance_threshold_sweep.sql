WITH tried AS (
    SELECT *, abs_variance > abs_threshold AND pct_variance > pct_threshold AS flagged
    FROM stock_reconciliation_refresh,
        (SELECT unnest([0, 2, 5, 10, 20]) AS abs_threshold),
        (SELECT unnest([0, 0.01, 0.03, 0.05, 0.10])::DECIMAL(5, 4) AS pct_threshold))
SELECT warehouse_id, abs_threshold, pct_threshold, count(reported_qty) AS compared_positions,
    count(*) FILTER (flagged) AS alert_positions, count(DISTINCT sku) FILTER (flagged) AS alert_skus,
    ifnull(sum(abs_variance) FILTER (flagged), 0)::BIGINT AS variance_units
FROM tried GROUP BY warehouse_id, abs_threshold, pct_threshold
