WITH latest AS (SELECT max(movement_date) AS last_day FROM movement_fact_load)
SELECT sku, warehouse_id, min(day) AS start_date, max(day) AS end_date,
    count(*)::INTEGER AS spell_days, min(balance) AS lowest_qty,
    bool_or(day = last_day) AS is_ongoing
FROM (
    SELECT *,
        day - row_number() OVER (PARTITION BY sku, warehouse_id ORDER BY day)::INTEGER AS spell
    FROM every_day_balance, latest
    WHERE has_moved AND balance <= 0 AND day <= last_day)
GROUP BY sku, warehouse_id, spell
