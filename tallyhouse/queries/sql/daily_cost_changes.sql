-- Every change that the daily load makes to the cost dimension.
SELECT n.drop_date, n.sku IS NOT NULL
    AND (o.unit_cost, o.supplier_id) IS DISTINCT FROM (n.unit_cost, n.supplier_id) AS opens
FROM daily_cost_lists n
FULL JOIN daily_cost_lists o ON o.sku = n.sku AND o.step + 1 = n.step
WHERE (o.unit_cost, o.supplier_id, o.currency, o.uom)
        IS DISTINCT FROM (n.unit_cost, n.supplier_id, n.currency, n.uom)
    AND o.step IS DISTINCT FROM (SELECT max(step) FROM daily_cost_lists)
