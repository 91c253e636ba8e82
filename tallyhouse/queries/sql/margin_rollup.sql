SELECT grouping(month_start, region, category)::INTEGER AS total_level,
    month_start, region, category, sum(units_sold)::BIGINT AS units_sold,
    sum(COLUMNS(['net_revenue', 'gross_margin'])),
    (round(sum(gross_margin) * 1000000 / nullif(sum(net_revenue) * 100, 0)) / 10000)
        ::DECIMAL(18, 4) AS margin_pct
FROM (SELECT *, date_trunc('month', summary_date)::DATE AS month_start FROM daily_margin_refresh)
GROUP BY CUBE (month_start, region, category)
HAVING count(*) > 0
