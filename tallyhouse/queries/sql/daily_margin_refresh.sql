WITH lines AS (
    SELECT transaction_date AS summary_date, ifnull(region, 'Unknown') AS region,
        ifnull(store_type, 'Unknown') AS store_type, category, quantity, total_amount AS amount,
        quantity::DECIMAL(20, 0) * unit_cost AS cost,
        is_return::INTEGER AS back, 1 - is_return::INTEGER AS sold,
        is_orphan_cost::INTEGER AS orphan
    FROM sales_fact_load
    JOIN store_dim_upsert USING (store_key)
    JOIN product_dim_upsert USING (product_key))
SELECT summary_date, region, store_type, category,
    sum(sold)::BIGINT AS transaction_count, sum(sold * quantity)::BIGINT AS units_sold,
    sum(back)::BIGINT AS return_count,
    sum(sold * amount) AS gross_revenue, sum(back * amount) AS return_value,
    sum(amount) AS net_revenue,
    sum(sold * cost) AS total_cost, sum(back * cost) AS return_cost,
    sum(amount - cost) AS gross_margin,
    (round(sum(amount - cost) * 1000000 / nullif(sum(amount) * 100, 0)) / 10000)
        ::DECIMAL(18, 4) AS margin_pct,
    sum(orphan)::BIGINT AS orphan_txn_count, sum(orphan * amount) AS orphan_value
FROM lines
GROUP BY summary_date, region, store_type, category
