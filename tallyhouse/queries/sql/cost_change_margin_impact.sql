SELECT *, (net_units::DECIMAL(20, 0) * (old_unit_cost - new_unit_cost))::DECIMAL(38, 4)
    AS margin_impact
FROM (
    SELECT sku, effective_from, effective_to,
        lag(unit_cost) OVER (PARTITION BY sku ORDER BY effective_from) AS old_unit_cost,
        unit_cost AS new_unit_cost,
        (SELECT ifnull(sum(quantity), 0)::BIGINT FROM sales_fact_load f
         WHERE f.cost_key = v.cost_key) AS net_units
    FROM cost_versions v)
WHERE old_unit_cost <> new_unit_cost
