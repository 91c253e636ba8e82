-- The first row of each SKU in each catalog drop, with its price in cents.
SELECT *, try_cast(list_price::VARCHAR AS DECIMAL(10, 2)) AS price
FROM (
    SELECT * REPLACE (
        nullif(upper(regexp_replace(sku, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS sku)
    FROM product_catalog)
WHERE sku IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY drop_date, sku)
