SELECT sku, warehouse_id, day AS month_start,
    sum(if(movement_date < day, quantity, 0))::BIGINT AS opening_qty,
    sum(if(movement_date >= day AND movement_type = 'receipt', quantity, 0))::BIGINT
        AS receipt_qty,
    sum(if(movement_date >= day AND movement_type = 'sale_out', quantity, 0))::BIGINT
        AS sale_out_qty,
    sum(if(movement_date >= day AND movement_type = 'transfer_in', quantity, 0))::BIGINT
        AS transfer_in_qty,
    sum(if(movement_date >= day AND movement_type = 'transfer_out', quantity, 0))::BIGINT
        AS transfer_out_qty,
    sum(if(movement_date >= day AND movement_type = 'adjustment', quantity, 0))::BIGINT
        AS adjustment_qty,
    sum(quantity)::BIGINT AS closing_qty
FROM (SELECT * FROM every_day_balance WHERE dayofmonth(day) = 1)
JOIN movement_fact_load USING (sku, warehouse_id)
WHERE movement_date <= last_day(day) AND day <= (SELECT max(movement_date) FROM movement_fact_load)
GROUP BY sku, warehouse_id, day
