SELECT * FROM (
    SELECT coalesce(s.transaction_id, m.reference_id) AS transaction_id,
        CASE WHEN count(m.sku) = 0 THEN 'no_movement'
             WHEN count(s.sku) = 0 THEN 'no_sale'
             WHEN count(m.sku) > 1 THEN 'several_movements'
             WHEN bool_or(m.sku <> s.sku) THEN 'wrong_sku'
             WHEN bool_or(m.quantity <> -s.quantity::BIGINT) THEN 'wrong_quantity' END AS problem,
        max(s.quantity) AS sold_qty, count(m.sku) AS movement_count,
        ifnull(sum(m.quantity), 0)::BIGINT AS moved_qty
    FROM sales_fact_load s
    FULL JOIN (
        SELECT * FROM movement_fact_load
        WHERE movement_type IN ('sale_out', 'receipt') AND reference_id LIKE 'TXN%') m
        ON m.reference_id = s.transaction_id
    GROUP BY 1)
WHERE problem IS NOT NULL
