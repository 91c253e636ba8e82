SELECT day AS valuation_date, warehouse_id, category, count(*) AS positions,
    sum(balance)::BIGINT AS units, sum(balance * ifnull(unit_cost, 0)) AS stock_value,
    sum(if(unit_cost IS NULL, balance, 0))::BIGINT AS uncosted_units
FROM every_day_balance b
JOIN product_dim_upsert USING (sku)
LEFT JOIN cost_versions v ON v.sku = b.sku AND day BETWEEN effective_from AND effective_to - 1
WHERE has_moved AND day = last_day(day)
    AND day <= (SELECT last_day(max(movement_date)) FROM movement_fact_load)
GROUP BY ALL
