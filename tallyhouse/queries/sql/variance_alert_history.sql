WITH runs AS (
    SELECT drop_date, lag(drop_date) OVER (ORDER BY drop_date) AS previous
    FROM staging_quality_gate WHERE passed),
flags AS (SELECT run, day, sku, warehouse_id FROM daily_marts WHERE flagged),
lasting AS (
    SELECT drop_date, count(*) AS kept
    FROM runs
    JOIN flags now ON now.run = drop_date
    JOIN flags old ON old.run = previous AND old.day = now.day AND old.sku = now.sku
        AND old.warehouse_id = now.warehouse_id
    GROUP BY drop_date),
totals AS (
    SELECT drop_date, count(run) AS positions, count(*) FILTER (flagged) AS affected_rows,
        list(concat(day, '|', sku, '|', warehouse_id) ORDER BY day, sku, warehouse_id)
            FILTER (flagged) AS listed
    FROM runs LEFT JOIN daily_marts ON run = drop_date GROUP BY drop_date)
SELECT drop_date, positions, affected_rows, affected_rows - ifnull(kept, 0) AS newly_flagged,
    lag(affected_rows, 1, 0) OVER (ORDER BY drop_date) - ifnull(kept, 0) AS cleared,
    ifnull(listed[:10], []) AS samples
FROM totals LEFT JOIN lasting USING (drop_date)
