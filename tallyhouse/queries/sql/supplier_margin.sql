SELECT *, net_revenue - net_cost AS gross_margin,
    (round((net_revenue - net_cost) * 1000000 / nullif(net_revenue * 100, 0)) / 10000)
        ::DECIMAL(18, 4) AS margin_pct
FROM (
    SELECT supplier_id, date_trunc('month', transaction_date)::DATE AS month_start,
        count(DISTINCT f.sku) AS skus, sum(quantity)::BIGINT AS net_units,
        sum(total_amount) AS net_revenue, sum(quantity::DECIMAL(20, 0) * f.unit_cost) AS net_cost
    FROM sales_fact_load f JOIN cost_scd2_merge USING (cost_key)
    GROUP BY ALL)
