-- The products that the daily load ends with.
SELECT DISTINCT ON (sku) sku, ifnull(category, 'Uncategorised') AS category
FROM catalog_lists JOIN staging_quality_gate USING (drop_date)
WHERE passed
ORDER BY drop_date DESC
