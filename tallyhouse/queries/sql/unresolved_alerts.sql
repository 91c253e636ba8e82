SELECT alert_id, detected_at,
    * EXCLUDE (alert_id, detected_at, resolved_at, resolution_notes)
FROM dq_alert_log
WHERE resolved_at IS NULL
