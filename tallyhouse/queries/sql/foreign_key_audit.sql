SELECT feed, parent_table, missing_value, count(*) AS child_rows,
    min(drop_date) AS first_drop, max(drop_date) AS last_drop
FROM (
    SELECT feed, drop_date, 'dim_product' AS parent_table, sku AS missing_value
    FROM fact_rows WHERE sku NOT IN (SELECT sku FROM product_dim_upsert)
    UNION ALL
    SELECT feed, drop_date, 'dim_store', site_id
    FROM fact_rows WHERE site_id NOT IN (SELECT store_id FROM store_dim_upsert)
    UNION ALL
    SELECT feed, drop_date, 'dim_date', day::VARCHAR FROM fact_rows WHERE year(day) <> 2026)
GROUP BY ALL
