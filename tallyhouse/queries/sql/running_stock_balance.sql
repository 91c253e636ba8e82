SELECT sku, warehouse_id, movement_date, sum(quantity)::BIGINT AS daily_qty,
    sum(sum(quantity)) OVER (PARTITION BY sku, warehouse_id ORDER BY movement_date)::BIGINT
        AS running_balance
FROM movement_fact_load
GROUP BY sku, warehouse_id, movement_date
