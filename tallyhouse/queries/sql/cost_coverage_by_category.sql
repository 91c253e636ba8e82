SELECT category, count(*) AS products,
    count(*) FILTER (costed) AS products_with_current_cost,
    count(*) FILTER (NOT costed) AS products_missing_current_cost
FROM (
    SELECT category, sku IN (SELECT sku FROM cost_versions WHERE is_current) AS costed
    FROM product_dim_upsert)
GROUP BY category
