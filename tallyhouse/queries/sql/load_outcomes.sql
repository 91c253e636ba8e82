-- What becomes of each clean row against the finished dimensions. Loaded rows have no reason.
SELECT * EXCLUDE (fault),
    coalesce(fault, if(
        row_number() OVER (PARTITION BY feed, key, fault ORDER BY drop_date, row_id) > 1,
        'already_loaded', NULL)) AS reason
FROM (
    SELECT *,
        CASE WHEN year(day) <> 2026 THEN 'unknown_date'
             WHEN sku NOT IN (SELECT sku FROM product_dim_upsert) THEN 'unknown_product'
             WHEN site_id NOT IN (SELECT store_id FROM store_dim_upsert) THEN 'unknown_site'
             WHEN NOT obeys THEN 'rule_broken' END AS fault
    FROM fact_rows)
