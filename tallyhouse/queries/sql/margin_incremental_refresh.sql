SELECT *, summary_date IN (
    SELECT transaction_date FROM sales_fact_load
    WHERE drop_date = (SELECT max(drop_date) FROM sales_fact_load)) AS was_refreshed
FROM daily_margin_refresh
