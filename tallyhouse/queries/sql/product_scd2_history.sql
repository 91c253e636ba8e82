-- A version is a run of successive drops in which a SKU has the same price and category.
WITH drops AS (
    SELECT drop_date, row_number() OVER (ORDER BY drop_date) AS step
    FROM catalog_lists GROUP BY drop_date),
listed AS (
    SELECT sku, drop_date, step, price,
        regexp_replace(category, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS category,
        regexp_replace(product_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS product_name,
        regexp_replace(brand, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS brand
    FROM catalog_lists JOIN drops USING (drop_date)),
runs AS (
    SELECT sku, price, category, min(drop_date) AS effective_from, max(step) AS last_step,
        last(product_name ORDER BY step) AS product_name, last(brand ORDER BY step) AS brand
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY sku, price, category ORDER BY step) AS run
        FROM listed)
    GROUP BY sku, price, category, run)
SELECT sku, price AS list_price, category, product_name, brand, effective_from,
    coalesce(drop_date, DATE '9999-12-31') AS effective_to, drop_date IS NULL AS is_current
FROM runs LEFT JOIN drops ON step = last_step + 1
