WITH open_drops AS (SELECT drop_date FROM staging_quality_gate WHERE passed),
judged AS (
    SELECT r.*,
        CASE WHEN year(day) <> 2026 THEN 'unknown_date'
             WHEN (p.since <= drop_date) IS NOT TRUE THEN 'unknown_product'
             WHEN (s.since <= drop_date) IS NOT TRUE THEN 'unknown_site' END AS first_reason,
        CASE WHEN year(day) NOT BETWEEN 2025 AND 2027 THEN 'unknown_date'
             WHEN p.since IS NULL THEN 'unknown_product'
             WHEN s.since IS NULL THEN 'unknown_site'
             WHEN NOT obeys THEN 'rule_broken' END AS reason
    FROM fact_rows r
    JOIN open_drops USING (drop_date)
    LEFT JOIN (
        SELECT sku, min(drop_date) AS since
        FROM catalog_lists JOIN open_drops USING (drop_date) GROUP BY sku) p USING (sku)
    LEFT JOIN (
        SELECT store_id AS site_id, min(drop_date) AS since
        FROM accepted_stores JOIN open_drops USING (drop_date) GROUP BY store_id) s USING (site_id)),
retried AS (
    SELECT w.*, ifnull(reason, if(
        c.key IS NULL
            AND row_number() OVER (PARTITION BY w.feed, w.key, reason ORDER BY drop_date, row_id) = 1,
        'loaded', 'already_loaded')) AS outcome
    FROM judged w
    LEFT JOIN (SELECT feed, key FROM daily_candidates WHERE added) c
        ON c.feed = w.feed AND c.key = w.key
    WHERE first_reason IS NOT NULL),
lists AS (SELECT DISTINCT step, effective_date FROM daily_cost_lists)
SELECT feed, r.row_id, r.drop_date, first_reason, outcome,
    if(feed = 'transactions' AND outcome = 'loaded', ifnull(unit_cost, 0), NULL)::DECIMAL(10, 4)
        AS unit_cost
FROM (
    SELECT *, (SELECT max(step) FROM lists WHERE step = 1 OR effective_date <= day) AS step
    FROM retried) r
LEFT JOIN daily_cost_lists USING (step, sku)
