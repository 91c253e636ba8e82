-- The stores and warehouses that the daily load ends with.
SELECT DISTINCT ON (store_id) store_id, ifnull(region, 'Unknown') AS region,
    ifnull(store_type, 'Unknown') AS store_type
FROM accepted_stores JOIN staging_quality_gate USING (drop_date)
WHERE passed
ORDER BY drop_date DESC, row_id DESC
