SELECT warehouse_id, store_name AS warehouse_name, count(*) AS scoped_sku_count,
    min(added_at) AS first_added_at, max(added_at) AS last_added_at
FROM reconciliation_scope_refresh JOIN store_dim_upsert ON store_id = warehouse_id
WHERE is_in_scope
GROUP BY ALL
