-- The clean cost lists with their text trimmed.
SELECT * REPLACE (
    regexp_replace(supplier_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS supplier_id,
    regexp_replace(currency, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS currency,
    regexp_replace(uom, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS uom)
FROM clean_cost_master
