SELECT dense_rank() OVER (ORDER BY sku) AS product_key, sku,
    coalesce(product_name, sku) AS product_name,
    coalesce(brand, 'Unknown') AS brand,
    coalesce(category, 'Uncategorised') AS category,
    if(list_price IS NULL, 0, price)::DECIMAL(10, 2) AS list_price,
    coalesce(active, true) AS is_active,
    drop_date AS last_drop_date
FROM catalog_lists
QUALIFY drop_date = max(drop_date) OVER (PARTITION BY sku)
