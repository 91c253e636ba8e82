SELECT category, sum(transaction_count)::BIGINT AS transactions,
    sum(units_sold)::BIGINT AS units_sold,
    sum(COLUMNS(['net_revenue', 'gross_margin'])),
    (round(sum(gross_margin) * 1000000 / nullif(sum(net_revenue) * 100, 0)) / 10000)
        ::DECIMAL(18, 4) AS margin_pct,
    sum(orphan_txn_count)::BIGINT AS orphan_txns
FROM daily_margin_refresh
GROUP BY ALL
