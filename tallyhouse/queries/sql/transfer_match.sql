SELECT *, (received_date - sent_date)::INTEGER AS transit_days,
    CASE WHEN sent_qty = 0 THEN 'never_sent' WHEN received_qty = 0 THEN 'not_received'
         WHEN received_qty < sent_qty THEN 'short' WHEN received_qty > sent_qty THEN 'over'
         ELSE 'balanced' END AS status
FROM (
    SELECT reference_id, sku,
        -sum(least(quantity, 0))::BIGINT AS sent_qty,
        sum(greatest(quantity, 0))::BIGINT AS received_qty,
        min(movement_date) FILTER (quantity < 0) AS sent_date,
        max(movement_date) FILTER (quantity > 0) AS received_date
    FROM movement_fact_load
    WHERE movement_type IN ('transfer_in', 'transfer_out') AND reference_id IS NOT NULL
    GROUP BY ALL)
