SELECT s.drop_date, s.sku, s.effective_date,
    CASE s.change_type WHEN 'new' THEN 'insert_initial' WHEN 'type2' THEN 'type2_change'
        WHEN 'type1' THEN 'type1_update' ELSE 'discontinued' END AS change_type,
    was.cost_key AS closed_cost_key, now.cost_key AS new_cost_key,
    if(s.change_type = 'type1', NULL, old_unit_cost) AS old_unit_cost,
    if(s.change_type = 'type1', NULL, new_unit_cost) AS new_unit_cost,
    if(s.change_type = 'type1', NULL, old_supplier_id) AS old_supplier_id,
    if(s.change_type = 'type1', NULL, new_supplier_id) AS new_supplier_id,
    old_currency, new_currency, old_uom, new_uom,
    CASE WHEN step = 1 THEN 'first-load bulk insert'
        WHEN s.change_type = 'new' THEN 'new SKU'
        WHEN s.change_type = 'discontinued' THEN 'SKU disappeared from source'
        WHEN s.change_type = 'type2' THEN concat_ws('; ',
            if(old_unit_cost IS DISTINCT FROM new_unit_cost, 'unit_cost: '
                || ifnull(old_unit_cost::VARCHAR, 'null') || ' → '
                || ifnull(new_unit_cost::VARCHAR, 'null'), NULL),
            if(old_supplier_id IS DISTINCT FROM new_supplier_id, 'supplier_id: '
                || ifnull(old_supplier_id::VARCHAR, 'null') || ' → '
                || ifnull(new_supplier_id::VARCHAR, 'null'), NULL))
        ELSE concat_ws('; ',
            if(old_currency IS DISTINCT FROM new_currency, 'currency: '
                || ifnull(old_currency::VARCHAR, 'null') || ' → '
                || ifnull(new_currency::VARCHAR, 'null'), NULL),
            if(old_uom IS DISTINCT FROM new_uom, 'uom: '
                || ifnull(old_uom::VARCHAR, 'null') || ' → '
                || ifnull(new_uom::VARCHAR, 'null'), NULL))
    END AS notes
FROM cost_steps s
LEFT JOIN cost_versions was ON was.sku = s.sku AND s.change_type <> 'new'
    AND was.effective_from < s.effective_date AND s.effective_date <= was.effective_to
LEFT JOIN cost_versions now ON now.sku = s.sku
    AND now.effective_from <= s.effective_date AND s.effective_date < now.effective_to
WHERE s.change_type <> 'unchanged'
