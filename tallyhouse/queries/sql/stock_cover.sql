SELECT *,
    (round(greatest(on_hand, 0) * 280 / nullif(recent_units, 0)) / 10)::DECIMAL(18, 1)
        AS days_of_cover
FROM (
    SELECT sku, warehouse_id, sum(quantity)::BIGINT AS on_hand,
        sum(if(movement_type = 'sale_out' AND movement_date > as_of - 28, -quantity::BIGINT, 0))
            ::BIGINT AS recent_units
    FROM movement_fact_load, (SELECT max(movement_date) AS as_of FROM movement_fact_load)
    GROUP BY ALL)
