WITH firsts AS (
    SELECT DISTINCT ON (drop_date, transaction_id) r.*, drop_date
    FROM read_transaction_files r JOIN landing_files USING (file_id)
    ORDER BY file_id, line_no),
typed AS (
SELECT * REPLACE (
    nullif(upper(regexp_replace(sku, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS sku,
    CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}')
          AND transaction_date NOT LIKE '%0000%'
         THEN try_strptime(transaction_date, ['%Y-%m-%d', '%d/%m/%Y'])::DATE END
        AS transaction_date)
FROM firsts)
SELECT DISTINCT ON (transaction_id) transaction_id, file_id, line_no, transaction_date, store_id,
    t.sku, quantity, (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(20, 2) AS total_amount,
    ifnull(unit_cost, 0)::DECIMAL(10, 4) AS unit_cost, v.sku IS NULL AS is_orphan_cost
FROM typed t
LEFT JOIN cost_versions v
    ON v.sku = t.sku AND transaction_date BETWEEN effective_from AND effective_to - 1
WHERE transaction_id IS NOT NULL AND year(transaction_date) = 2026
    AND t.sku IN (SELECT sku FROM product_dim_upsert)
    AND store_id IN (SELECT store_id FROM store_dim_upsert)
    AND quantity <> 0 AND unit_price IS NOT NULL
ORDER BY drop_date, file_id, line_no
