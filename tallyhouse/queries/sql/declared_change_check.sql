WITH drops AS (
    SELECT drop_date, row_number() OVER (ORDER BY drop_date) AS step FROM cost_drops),
listed AS (SELECT * FROM cost_lists JOIN drops USING (drop_date)),
actual AS (
    SELECT d.drop_date, coalesce(n.sku, o.sku) AS sku, true AS happened,
        CASE WHEN o.sku IS NULL THEN 'new'
             WHEN n.sku IS NULL THEN 'discontinued'
             WHEN o.unit_cost <> n.unit_cost AND o.supplier_id <> n.supplier_id THEN 'both'
             WHEN o.unit_cost <> n.unit_cost THEN 'unit_cost'
             WHEN o.supplier_id <> n.supplier_id THEN 'supplier'
             WHEN o.uom IS DISTINCT FROM n.uom THEN 'uom' END AS change_kind
    FROM listed n
    FULL JOIN listed o ON o.sku = n.sku AND o.step + 1 = n.step
    JOIN drops d ON d.step = coalesce(n.step, o.step + 1)
    WHERE d.step > 1),
claims AS (
    SELECT DISTINCT drop_date, sku, change_kind, true AS claimed
    FROM normalised_declarations
    WHERE sku IS NOT NULL)
SELECT drop_date, sku, change_kind,
    CASE WHEN happened AND claimed THEN 'confirmed'
         WHEN claimed THEN 'unfounded' ELSE 'undeclared' END AS status
FROM actual FULL JOIN claims USING (drop_date, sku, change_kind)
WHERE change_kind IN ('new', 'discontinued', 'both', 'unit_cost', 'supplier', 'uom')
