-- Every merged cost list beside the one merged before it.
WITH drops AS (
    SELECT *, row_number() OVER (ORDER BY drop_date) AS step FROM cost_drops WHERE merged),
listed AS (SELECT * FROM cost_lists JOIN drops USING (drop_date))
SELECT d.step, d.drop_date, d.effective_date, coalesce(n.sku, o.sku) AS sku,
    CASE WHEN o.sku IS NULL THEN 'new'
         WHEN n.sku IS NULL THEN 'discontinued'
         WHEN o.unit_cost <> n.unit_cost OR o.supplier_id <> n.supplier_id THEN 'type2'
         WHEN o.currency IS DISTINCT FROM n.currency OR o.uom IS DISTINCT FROM n.uom THEN 'type1'
         ELSE 'unchanged' END AS change_type,
    o.unit_cost AS old_unit_cost, n.unit_cost AS new_unit_cost,
    o.supplier_id AS old_supplier_id, n.supplier_id AS new_supplier_id,
    o.currency AS old_currency, n.currency AS new_currency,
    o.uom AS old_uom, n.uom AS new_uom
FROM listed n
FULL JOIN listed o ON o.sku = n.sku AND o.step + 1 = n.step
JOIN drops d ON d.step = coalesce(n.step, o.step + 1)
