SELECT drop_date, 'WARNING' AS alert_severity, 'orphan_skus_in_transactions' AS alert_type,
    'staging.transactions' AS affected_table, count(*) AS affected_rows,
    list(sku ORDER BY sku)[:10] AS sample_skus,
    count(*) || ' sold SKUs are not on the cost list of the same drop, '
        || 'so their margin may be overstated.' AS description
FROM uncosted_skus
WHERE drop_date IN (SELECT drop_date FROM cost_master)
GROUP BY drop_date
