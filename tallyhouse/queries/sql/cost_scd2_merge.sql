-- A version runs from the step that opens it to the next step that closes one.
WITH last_list AS (SELECT * FROM cost_steps WHERE step = (SELECT max(step) FROM cost_steps))
SELECT row_number() OVER (ORDER BY o.sku, o.step) AS cost_key, o.sku,
    o.new_unit_cost AS unit_cost, o.new_supplier_id AS supplier_id,
    if(c.sku IS NULL, l.new_currency, c.old_currency) AS currency,
    if(c.sku IS NULL, l.new_uom, c.old_uom) AS uom,
    if(o.step = 1, DATE '2000-01-01', o.effective_date) AS effective_from,
    coalesce(c.effective_date, DATE '9999-12-31') AS effective_to,
    c.sku IS NULL AS is_current
FROM (SELECT * FROM cost_steps WHERE change_type IN ('new', 'type2')) o
ASOF LEFT JOIN (SELECT * FROM cost_steps WHERE change_type IN ('type2', 'discontinued')) c
    ON c.sku = o.sku AND o.step < c.step
LEFT JOIN last_list l ON l.sku = o.sku
UNION ALL
SELECT -1, '__UNKNOWN__', 0::DECIMAL(10, 4), '__UNKNOWN__', 'NZD', 'each',
    DATE '2000-01-01', DATE '9999-12-31', false
