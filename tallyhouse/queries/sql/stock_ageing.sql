-- All outflows together use up the oldest inflows; what they leave is the stock.
SELECT * FROM (
    SELECT sku, warehouse_id, movement_date AS inflow_date,
        least(inflow, sum(inflow) OVER (PARTITION BY sku, warehouse_id ORDER BY movement_date)
            + sum(outflow) OVER (PARTITION BY sku, warehouse_id))::BIGINT AS units_left,
        (max(movement_date) OVER () - movement_date)::INTEGER AS age_days
    FROM (
        SELECT sku, warehouse_id, movement_date,
            sum(greatest(quantity, 0)) AS inflow, sum(least(quantity, 0)) AS outflow
        FROM movement_fact_load
        GROUP BY ALL))
WHERE units_left > 0
