SELECT sku, date_trunc('month', transaction_date)::DATE AS month_start, count(*) AS sales_count,
    count(*) FILTER (unit_price < unit_cost) AS below_cost_count,
    sum(quantity) FILTER (unit_price < unit_cost)::BIGINT AS below_cost_units,
    sum(quantity::DECIMAL(20, 0) * greatest(unit_cost - unit_price, 0)) AS loss
FROM sales_fact_load
WHERE quantity > 0 AND NOT is_orphan_cost
GROUP BY ALL
HAVING loss > 0
