SELECT run_id, dag_id, dag_run_id, task_id, started_at, finished_at,
    round((epoch_us(finished_at) - epoch_us(started_at)) * 0.000001, 2)::DECIMAL(14, 2)
        AS duration_seconds,
    status, rows_in, rows_out, rows_changed, notes, error_message
FROM task_run_log
WHERE status IN ('SUCCESS', 'FAILED', 'RUNNING', 'SKIPPED')
