-- Decides for every pair at every refresh whether it is recent, then reads off the outcome.
WITH refreshes AS (
    SELECT drop_date, max(max(movement_date)) OVER (ORDER BY drop_date) AS as_of
    FROM movement_fact_load GROUP BY drop_date),
recent AS (
    SELECT sku, warehouse_id, min(as_of) AS added_at, max(r.drop_date) AS last_recent
    FROM (
        SELECT sku, warehouse_id, drop_date, max(movement_date) AS moved
        FROM movement_fact_load GROUP BY ALL) m
    JOIN refreshes r ON m.drop_date <= r.drop_date AND moved >= as_of - 90
    GROUP BY ALL)
SELECT sku, warehouse_id, as_of IS NULL AS is_in_scope, added_at, as_of AS removed_at
FROM recent ASOF LEFT JOIN refreshes ON last_recent < drop_date
