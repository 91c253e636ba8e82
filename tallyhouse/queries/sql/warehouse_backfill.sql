SELECT 'dim_date' AS table_name, 365::BIGINT AS row_count, NULL::BIGINT AS quantity_total
UNION ALL SELECT 'dim_product', count(*), NULL FROM product_dim_upsert
UNION ALL SELECT 'dim_store', count(*), NULL FROM store_dim_upsert
UNION ALL SELECT 'dim_product_cost', count(*), NULL FROM cost_scd2_merge
UNION ALL SELECT 'scd2_change_log', count(*), NULL FROM cost_change_log
UNION ALL SELECT 'dim_reconciliation_scope', count(*), NULL FROM reconciliation_scope_refresh
UNION ALL SELECT 'fact_sales', count(*), ifnull(sum(quantity), 0)::BIGINT FROM sales_fact_load
UNION ALL SELECT 'fact_inventory_movements', count(*), ifnull(sum(quantity), 0)::BIGINT
    FROM movement_fact_load
UNION ALL SELECT 'bridge_inventory_snapshot', count(*), ifnull(sum(reported_qty), 0)::BIGINT
    FROM snapshot_bridge_load
UNION ALL SELECT 'daily_margin_summary', count(*), ifnull(sum(units_sold), 0)::BIGINT
    FROM daily_margin_refresh
UNION ALL SELECT 'stock_reconciliation', count(*), ifnull(sum(abs_variance), 0)::BIGINT
    FROM stock_reconciliation_refresh
