SELECT reconciliation_date, count(*) AS scoped_positions,
    count(*) - count(snapshot_source) AS missing_snapshots,
    sum(alert_flag::INTEGER)::BIGINT AS alert_positions,
    (round(sum(abs_variance) * 100 / count(*)) / 100)::DECIMAL(20, 2) AS avg_abs_variance,
    max(abs_variance) AS max_abs_variance
FROM stock_reconciliation_refresh
GROUP BY ALL
