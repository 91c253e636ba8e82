SELECT sku, category, is_active, last_sale_date,
    ((SELECT max(transaction_date) FROM sales_fact_load) - last_sale_date)::INTEGER AS days_idle
FROM product_dim_upsert
LEFT JOIN (
    SELECT sku, max(transaction_date) AS last_sale_date
    FROM sales_fact_load WHERE NOT is_return GROUP BY sku) USING (sku)
WHERE ifnull(days_idle >= 90, true)
