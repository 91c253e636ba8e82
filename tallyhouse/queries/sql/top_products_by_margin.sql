SELECT store_id, month_start,
    row_number() OVER (
        PARTITION BY store_id, month_start ORDER BY gross_margin DESC, sku)::INTEGER AS margin_rank,
    sku, net_units, net_revenue, gross_margin
FROM (
    SELECT store_id, date_trunc('month', transaction_date)::DATE AS month_start, sku,
        sum(quantity)::BIGINT AS net_units, sum(total_amount) AS net_revenue,
        sum(total_amount - quantity::DECIMAL(20, 0) * unit_cost) AS gross_margin
    FROM sales_fact_load
    WHERE NOT is_orphan_cost
    GROUP BY ALL)
QUALIFY margin_rank <= 10
