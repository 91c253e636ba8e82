WITH raw AS (
    SELECT 'transactions' AS feed, drop_date, transaction_id AS key,
        row_id IN (SELECT row_id FROM clean_transactions) AS kept, false AS bad_cost
    FROM pos_transactions
    UNION ALL
    SELECT 'movements', drop_date, movement_id,
        row_id IN (SELECT row_id FROM clean_movements), false
    FROM inv_movements
    UNION ALL
    SELECT 'snapshots', drop_date, row_id::VARCHAR,
        row_id IN (SELECT row_id FROM clean_snapshots), false
    FROM inventory_snapshot
    UNION ALL
    SELECT 'costs', drop_date, sku, row_id IN (SELECT row_id FROM clean_cost_master),
        row_id IN (SELECT row_id FROM complete_costs WHERE unit_cost <= 0)
    FROM normalised_costs)
SELECT feed, drop_date, count(*) AS rows_in,
    count(*) - count(DISTINCT [key]) AS duplicates,
    count(DISTINCT [key]) - count(*) FILTER (kept OR bad_cost) AS incomplete,
    count(*) FILTER (bad_cost) AS bad_costs,
    count(*) FILTER (kept) AS rows_out
FROM raw
GROUP BY ALL
