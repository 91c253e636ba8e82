SELECT DISTINCT feed, month_start, days_late,
    count(*) OVER (PARTITION BY feed, month_start, days_late) AS row_count,
    (round(count(*) OVER (monthly ORDER BY days_late) * 10000 / count(*) OVER monthly) / 10000)
        ::DECIMAL(18, 4) AS share_arrived
FROM (
    SELECT feed, date_trunc('month', day)::DATE AS month_start,
        (drop_date - day)::INTEGER AS days_late
    FROM load_outcomes
    WHERE reason IS NULL)
WINDOW monthly AS (PARTITION BY feed, month_start)
