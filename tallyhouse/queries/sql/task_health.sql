SELECT task_id, count(*) FILTER (is_last) AS runs, count(*) AS attempts,
    count(*) FILTER (status = 'FAILED') AS failed_attempts,
    count(*) FILTER (is_last AND status = 'FAILED') AS failed_runs,
    count(*) FILTER (is_last AND status = 'RUNNING') AS unfinished_runs,
    count(*) FILTER (is_last AND status = 'SUCCESS' AND ever_failed) AS recovered_runs,
    avg(duration_seconds) FILTER (status = 'SUCCESS') AS mean_seconds
FROM (
    SELECT *, row_number() OVER (run ORDER BY started_at DESC, run_id DESC) = 1 AS is_last,
        bool_or(status = 'FAILED') OVER run AS ever_failed
    FROM run_log_load
    WINDOW run AS (PARTITION BY task_id, dag_id, dag_run_id))
GROUP BY task_id
