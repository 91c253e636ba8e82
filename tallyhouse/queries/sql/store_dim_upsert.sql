SELECT dense_rank() OVER (ORDER BY store_id) AS store_key, store_id, store_name, region, store_type,
    coalesce(lower(is_warehouse) IN ('true', '1', 'yes'), false) AS is_warehouse,
    home_warehouse_id,
    CASE WHEN regexp_full_match(open_date, '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}')
          AND open_date NOT LIKE '%0000%'
         THEN try_strptime(open_date, ['%Y-%m-%d', '%d/%m/%Y'])::DATE END AS open_date,
    drop_date AS last_drop_date
FROM accepted_stores
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY drop_date DESC, row_id DESC) = 1
