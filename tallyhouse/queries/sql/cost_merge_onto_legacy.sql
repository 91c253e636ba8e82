-- The history of the new lists alone, spliced onto the legacy versions that can be kept.
WITH takeover AS (SELECT min(effective_date) AS day FROM cost_drops WHERE merged),
kept AS (
    SELECT * REPLACE (
        regexp_replace(supplier_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS supplier_id,
        regexp_replace(currency, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS currency,
        regexp_replace(uom, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS uom)
    FROM legacy_cost_history
    WHERE sku NOT IN (SELECT sku FROM cost_history_check)
        AND sku NOT IN (
            SELECT sku FROM legacy_cost_history, takeover
            WHERE effective_from >= day OR (NOT is_current AND effective_to > day))),
fresh AS (
    SELECT coalesce(k.cost_key, v.cost_key
            + (SELECT greatest(max(cost_key), 0) FROM legacy_cost_history)) AS cost_key,
        v.sku, v.unit_cost, v.supplier_id, v.currency, v.uom,
        CASE WHEN k.sku IS NOT NULL THEN k.effective_from
             WHEN EXISTS (SELECT 1 FROM kept)
                 THEN greatest(v.effective_from, (SELECT day FROM takeover))
             ELSE v.effective_from END AS effective_from,
        v.effective_to, v.is_current, k.cost_key AS legacy_cost_key
    FROM cost_versions v
    LEFT JOIN kept k ON k.is_current AND v.effective_from = DATE '2000-01-01'
        AND k.sku = v.sku AND k.unit_cost = v.unit_cost AND k.supplier_id = v.supplier_id)
SELECT * FROM fresh
UNION ALL
SELECT cost_key, sku, unit_cost, supplier_id, currency, uom, effective_from,
    if(is_current, coalesce(day, effective_to), effective_to), is_current AND day IS NULL, cost_key
FROM kept, takeover
WHERE cost_key NOT IN (SELECT cost_key FROM fresh)
