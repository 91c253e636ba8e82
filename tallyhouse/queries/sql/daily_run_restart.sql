-- The control totals of an undisturbed daily load.
SELECT 'dim_date' AS table_name, 365::BIGINT AS row_count, NULL::BIGINT AS quantity_total
UNION ALL SELECT 'dim_product', count(*), NULL FROM daily_products
UNION ALL SELECT 'dim_store', count(*), NULL FROM daily_sites
UNION ALL SELECT 'dim_product_cost', count(*) + 1, NULL FROM daily_cost_changes WHERE opens
UNION ALL SELECT 'scd2_change_log', count(*), NULL FROM daily_cost_changes
UNION ALL SELECT 'fact_sales', count(*), ifnull(sum(quantity), 0)::BIGINT FROM daily_sales
UNION ALL SELECT 'fact_inventory_movements', count(*), ifnull(sum(quantity), 0)::BIGINT
    FROM daily_candidates WHERE added AND feed = 'movements'
UNION ALL SELECT 'bridge_inventory_snapshot', count(*), ifnull(sum(quantity), 0)::BIGINT
    FROM daily_candidates WHERE added AND feed = 'snapshots'
UNION ALL SELECT 'daily_margin_summary',
        count(DISTINCT (transaction_date, region, store_type, category)),
        ifnull(sum(greatest(quantity, 0)), 0)::BIGINT
    FROM daily_sales JOIN daily_products USING (sku) JOIN daily_sites USING (store_id)
