SELECT * REPLACE ((quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(20, 2) AS total_amount),
    coalesce(quantity < 0, false) AS is_return
FROM normalised_transactions
WHERE row_id IN (SELECT min(row_id) FROM pos_transactions GROUP BY drop_date, transaction_id)
    AND COLUMNS(['transaction_id', 'transaction_date', 'store_id', 'sku']) IS NOT NULL
