WITH findings AS (
    SELECT drop_date, 'unknown_sku' AS check_name FROM (
        SELECT * FROM uncosted_skus
        EXCEPT SELECT drop_date, sku FROM normalised_declarations WHERE change_kind = 'orphan')
    UNION ALL
    SELECT drop_date, 'unmatched_transaction' FROM (
        SELECT drop_date, transaction_id FROM pos_transactions WHERE transaction_id IS NOT NULL
        EXCEPT SELECT drop_date, reference_id FROM inv_movements
        WHERE movement_type IN ('sale_out', 'receipt') AND reference_id LIKE 'TXN%')
    UNION ALL
    SELECT drop_date, 'positive_sale_out'
    FROM inv_movements WHERE movement_type = 'sale_out' AND quantity > 0
    UNION ALL
    SELECT drop_date, 'negative_receipt'
    FROM inv_movements WHERE movement_type = 'receipt' AND quantity < 0
    UNION ALL
    SELECT drop_date, 'repeated_cost_sku'
    FROM normalised_costs GROUP BY drop_date, sku HAVING count(sku) > 1
    UNION ALL
    SELECT drop_date, 'non_positive_cost' FROM cost_master WHERE unit_cost <= 0
    UNION ALL
    SELECT drop_date, 'bad_warehouse'
    FROM inventory_snapshot ANTI JOIN store_dim_upsert ON store_id = warehouse_id AND is_warehouse),
checks AS (
    SELECT drop_date, unnest([
        'unknown_sku', 'unmatched_transaction', 'positive_sale_out', 'negative_receipt',
        'repeated_cost_sku', 'non_positive_cost', 'bad_warehouse']) AS check_name
    FROM (SELECT DISTINCT drop_date FROM raw_rows))
SELECT c.drop_date, c.check_name, count(f.drop_date) AS violations,
    count(f.drop_date) <= if(c.check_name = 'unmatched_transaction', 10, 0) AS passed
FROM checks c LEFT JOIN findings f ON f.drop_date = c.drop_date AND f.check_name = c.check_name
GROUP BY c.drop_date, c.check_name
