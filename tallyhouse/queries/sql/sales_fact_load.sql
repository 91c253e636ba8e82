SELECT t.row_id AS sale_key, transaction_id, drop_date, transaction_date,
    strftime(transaction_date, '%Y%m%d')::INTEGER AS date_key,
    t.sku, product_key, t.store_id, store_key,
    ifnull(cost_key, -1) AS cost_key, ifnull(unit_cost, 0)::DECIMAL(10, 4) AS unit_cost,
    quantity, unit_price, total_amount, is_return, v.sku IS NULL AS is_orphan_cost,
    customer_id, payment_method
FROM clean_transactions t
JOIN product_dim_upsert USING (sku)
JOIN store_dim_upsert USING (store_id)
LEFT JOIN cost_versions v
    ON v.sku = t.sku AND transaction_date BETWEEN effective_from AND effective_to - 1
WHERE row_id IN (SELECT row_id FROM load_outcomes WHERE feed = 'transactions' AND reason IS NULL)
