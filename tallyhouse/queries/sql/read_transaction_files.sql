SELECT file_id, line_no,
    f[1] AS transaction_id,
    f[2] AS transaction_date,
    f[3] AS store_id,
    f[4] AS sku,
    try_cast(f[5] AS INTEGER) AS quantity,
    try_cast(f[6] AS DECIMAL(10, 2)) AS unit_price,
    try_cast(f[7] AS DECIMAL(12, 2)) AS total_amount,
    f[8] AS customer_id,
    f[9] AS payment_method
FROM upload_lines
WHERE feed = 'transactions' AND len(f) = 9
    AND header = 'transaction_id,transaction_date,store_id,sku,'
        || 'quantity,unit_price,total_amount,customer_id,payment_method'
    AND (f[5] IS NULL
        OR regexp_full_match(f[5], '-?\d+') AND quantity IS NOT NULL)
    AND (f[6] IS NULL
        OR regexp_full_match(f[6], '-?\d+(\.\d{1,2}0*)?') AND unit_price IS NOT NULL)
    AND (f[7] IS NULL
        OR regexp_full_match(f[7], '-?\d+(\.\d{1,2}0*)?') AND total_amount IS NOT NULL)
