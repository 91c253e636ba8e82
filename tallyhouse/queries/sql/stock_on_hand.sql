SELECT sku, warehouse_id, sum(quantity)::BIGINT AS on_hand, count(*) AS movement_count,
    max(movement_date) AS last_movement_date
FROM movement_fact_load
GROUP BY ALL
