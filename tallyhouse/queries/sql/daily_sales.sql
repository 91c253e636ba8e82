-- The sales that the daily load adds, at the cost of the list that applies when they arrive.
WITH lists AS (SELECT DISTINCT step, drop_date, effective_date FROM daily_cost_lists)
SELECT s.*, unit_cost
FROM (
    SELECT *, (
        SELECT max(step) FROM lists l
        WHERE l.drop_date <= t.drop_date
            AND (step = 1 OR effective_date <= transaction_date)) AS step
    FROM clean_transactions t
    WHERE row_id IN (SELECT row_id FROM daily_candidates WHERE feed = 'transactions' AND added)) s
LEFT JOIN daily_cost_lists USING (step, sku)
