SELECT file_id, entry_no,
    if(json_type(entry, 'sku') = 'VARCHAR', entry ->> 'sku', NULL)
        AS sku,
    if(json_type(entry, 'product_name') = 'VARCHAR', entry ->> 'product_name', NULL)
        AS product_name,
    if(json_type(entry, 'brand') = 'VARCHAR', entry ->> 'brand', NULL)
        AS brand,
    if(json_type(entry, 'category') = 'VARCHAR', entry ->> 'category', NULL)
        AS category,
    if(json_type(entry, 'list_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        (entry ->> 'list_price')::DOUBLE, NULL) AS list_price,
    if(json_type(entry, 'supplier_id') = 'VARCHAR', entry ->> 'supplier_id', NULL)
        AS supplier_id,
    if(json_type(entry, 'active') = 'BOOLEAN', (entry ->> 'active')::BOOLEAN, NULL) AS active
FROM (
    SELECT file_id, unnest(entries) AS entry, generate_subscripts(entries, 1)::INTEGER AS entry_no
    FROM catalog_documents)
