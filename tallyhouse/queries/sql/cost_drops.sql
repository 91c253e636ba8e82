-- Each cost list's effective date, and whether it is later than all before it.
SELECT *,
    effective_date > greatest(DATE '2000-01-01', max(effective_date) OVER (
        ORDER BY drop_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS merged
FROM (
    SELECT drop_date, coalesce(max(extracted_at)::DATE, drop_date) AS effective_date
    FROM cost_lists
    GROUP BY drop_date)
