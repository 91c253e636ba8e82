SELECT feed, row_id, drop_date, sku, site_id, reason FROM load_outcomes WHERE reason IS NOT NULL
