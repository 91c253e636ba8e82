SELECT table_name, drop_date, count(*) AS row_count, count(DISTINCT sku) AS raw_skus,
    count(*) - count(sku) AS null_skus
FROM raw_rows
GROUP BY ALL
