SELECT
    CASE WHEN strftime(summary_date, '%m-%d')
             IN ('01-01', '01-02', '02-06', '04-25', '12-25', '12-26') THEN 'holiday'
         WHEN isodow(summary_date) > 5 THEN 'weekend' ELSE 'weekday' END AS day_type,
    store_type, count(DISTINCT summary_date) AS trading_days,
    sum(COLUMNS(['net_revenue', 'gross_margin'])),
    (round(sum(net_revenue) * 100 / count(DISTINCT summary_date)) / 100)
        ::DECIMAL(20, 2) AS revenue_per_day,
    (round(sum(gross_margin) * 1000000 / nullif(sum(net_revenue) * 100, 0)) / 10000)
        ::DECIMAL(18, 4) AS margin_pct
FROM daily_margin_refresh
GROUP BY ALL
