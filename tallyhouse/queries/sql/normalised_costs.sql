-- Every raw row, with its SKU normalised.
SELECT * REPLACE (
    nullif(upper(regexp_replace(sku, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS sku)
FROM cost_master
