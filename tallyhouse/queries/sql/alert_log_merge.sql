SELECT dag_run_id, alert_type, affected_table, alert_id, detected_at, alert_severity, affected_rows,
    resolved_at, count(*) OVER same_alert AS times_raised
FROM dq_alert_log
WHERE alert_severity IN ('INFO', 'WARNING', 'ERROR')
WINDOW same_alert AS (PARTITION BY dag_run_id, alert_type, affected_table)
QUALIFY row_number() OVER (same_alert ORDER BY detected_at, alert_id) = 1
