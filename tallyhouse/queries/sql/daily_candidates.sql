-- The clean rows whose date, product and site the daily load knows on the day of their drop.
WITH open_drops AS (SELECT drop_date FROM staging_quality_gate WHERE passed),
known AS (
    SELECT *, bool_and(obeys) OVER (PARTITION BY feed, drop_date) AS accepted
    FROM fact_rows r
    WHERE drop_date IN (FROM open_drops) AND year(day) = 2026
        AND drop_date >= (
            SELECT min(drop_date) FROM catalog_lists JOIN open_drops USING (drop_date)
            WHERE sku = r.sku)
        AND drop_date >= (
            SELECT min(drop_date) FROM accepted_stores JOIN open_drops USING (drop_date)
            WHERE store_id = r.site_id))
SELECT *, accepted
    AND row_number() OVER (PARTITION BY feed, key, accepted ORDER BY drop_date, row_id) = 1 AS added
FROM known
