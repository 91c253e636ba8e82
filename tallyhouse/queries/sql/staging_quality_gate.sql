SELECT *, least(transaction_rows, movement_rows, cost_rows) > 0 AS passed,
    CASE WHEN transaction_rows = 0 THEN 'transactions' WHEN movement_rows = 0 THEN 'movements'
         WHEN cost_rows = 0 THEN 'costs' END AS first_empty,
    (SELECT count(*) FROM uncosted_skus u WHERE u.drop_date = d.drop_date) AS orphan_skus
FROM (
    SELECT drop_date,
        count(*) FILTER (feed = 'transactions') AS transaction_rows,
        count(*) FILTER (feed = 'movements') AS movement_rows,
        count(*) FILTER (feed = 'costs') AS cost_rows,
        count(*) FILTER (feed = 'snapshots') AS snapshot_rows
    FROM raw_rows
    GROUP BY drop_date) d
