WITH drops AS (
    SELECT drop_date FROM raw_rows
    UNION SELECT drop_date FROM product_catalog
    UNION SELECT drop_date FROM store_master),
loads AS (
    SELECT drop_date, bool_and(accepted) AS accepted,
        count(*) FILTER (added AND feed = 'transactions') AS sales,
        count(*) FILTER (added AND feed = 'movements') AS movements,
        count(*) FILTER (added AND feed = 'snapshots') AS snapshots
    FROM daily_candidates GROUP BY drop_date),
worth AS (
    SELECT drop_date, count(*) - count(unit_cost) AS orphans, sum(total_amount) AS revenue,
        sum(total_amount - quantity::DECIMAL(20, 0) * ifnull(unit_cost, 0)) AS margin
    FROM daily_sales GROUP BY drop_date),
versions AS (
    SELECT drop_date, count(*) AS opened FROM daily_cost_changes WHERE opens GROUP BY drop_date)
SELECT drop_date,
    CASE WHEN passed IS NOT TRUE THEN 'blocked' WHEN NOT accepted THEN 'failed' ELSE 'ok' END
        AS status,
    ifnull(opened, 0) AS cost_versions_added, ifnull(sales, 0) AS sales_added,
    ifnull(movements, 0) AS movements_added, ifnull(snapshots, 0) AS snapshots_added,
    ifnull(orphans, 0) AS orphan_sales, ifnull(revenue, 0) AS net_revenue,
    ifnull(margin, 0) AS gross_margin
FROM drops
LEFT JOIN staging_quality_gate USING (drop_date)
LEFT JOIN loads USING (drop_date)
LEFT JOIN worth USING (drop_date)
LEFT JOIN versions USING (drop_date)
