SELECT sku, product_name, category, cost_key, unit_cost, supplier_id, currency, uom,
    effective_from, effective_to, is_current
FROM cost_scd2_merge
LEFT JOIN product_dim_upsert USING (sku)
WHERE sku IN (SELECT sku FROM cost_change_log) AND NOT starts_with(sku, '__')
