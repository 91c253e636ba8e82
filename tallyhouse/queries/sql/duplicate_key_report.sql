SELECT feed, business_key, count(*) AS copies, count(DISTINCT drop_date) AS drops,
    count(DISTINCT fields) AS variants, min(drop_date) AS first_drop, max(drop_date) AS last_drop
FROM (
    SELECT 'transactions' AS feed, transaction_id AS business_key, drop_date,
        [transaction_date, store_id, sku, quantity::VARCHAR, unit_price::VARCHAR,
         total_amount::VARCHAR, customer_id, payment_method] AS fields
    FROM pos_transactions
    UNION ALL
    SELECT 'movements', movement_id, drop_date,
        [movement_date, sku, warehouse_id, movement_type, quantity::VARCHAR, reference_id, notes]
    FROM inv_movements)
WHERE business_key IS NOT NULL
GROUP BY feed, business_key
HAVING count(*) > 1
