SELECT summary_date, category, region, store_type, orphan_txn_count, orphan_value, net_revenue,
    (round(orphan_value * 1000000 / nullif(net_revenue * 100, 0)) / 10000)
        ::DECIMAL(18, 4) AS orphan_revenue_pct
FROM daily_margin_refresh
WHERE orphan_txn_count > 0
