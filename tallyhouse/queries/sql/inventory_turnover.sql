-- Each month end counts half towards its own month and half towards the next.
WITH parts AS (
    SELECT date_trunc('month', valuation_date + unnest([0, 1]))::DATE AS month_start, category,
        stock_value * 0.5 AS held
    FROM inventory_valuation),
totals AS (
    SELECT month_start, category,
        round(ifnull(sum(held), 0), 4)::DECIMAL(38, 4) AS average_stock_value,
        ifnull(sum(net_revenue - gross_margin), 0) AS cost_of_sales,
        ifnull(sum(gross_margin), 0) AS gross_margin
    FROM (
        SELECT * FROM parts
        WHERE month_start < (SELECT max(valuation_date) FROM inventory_valuation)
        UNION ALL BY NAME
        SELECT *, date_trunc('month', summary_date)::DATE AS month_start FROM daily_margin_refresh)
    GROUP BY ALL)
SELECT *,
    (round(cost_of_sales * 10000 / nullif(greatest(average_stock_value, 0), 0)) / 10000)
        ::DECIMAL(18, 4) AS turns,
    (round(gross_margin * 10000 / nullif(greatest(average_stock_value, 0), 0)) / 10000)
        ::DECIMAL(18, 4) AS margin_return
FROM totals
