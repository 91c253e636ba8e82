-- Every raw row, with its SKU normalised and its date read.
SELECT * REPLACE (
    nullif(upper(regexp_replace(sku, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS sku,
    CASE WHEN regexp_full_match(movement_date, '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}')
          AND movement_date NOT LIKE '%0000%'
         THEN try_strptime(movement_date, ['%Y-%m-%d', '%d/%m/%Y'])::DATE END AS movement_date)
FROM inv_movements
