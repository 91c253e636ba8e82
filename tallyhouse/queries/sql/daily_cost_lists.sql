-- The cost lists that the daily load merges, numbered. Blocked drops take no part.
WITH drops AS (
    SELECT drop_date, effective_date
    FROM cost_drops
    WHERE drop_date IN (SELECT drop_date FROM staging_quality_gate WHERE passed)
    QUALIFY effective_date > greatest(DATE '2000-01-01', max(effective_date) OVER (
        ORDER BY drop_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))
SELECT *, dense_rank() OVER (ORDER BY drop_date) AS step
FROM cost_lists JOIN drops USING (drop_date)
