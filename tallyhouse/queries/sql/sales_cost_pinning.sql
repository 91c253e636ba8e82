-- The cost known on arrival is that of the last list delivered by then and in effect on the day.
SELECT *, (quantity::DECIMAL(20, 0) * (pinned_unit_cost - final_unit_cost))::DECIMAL(22, 4)
    AS margin_effect
FROM (
    SELECT transaction_id, f.drop_date, transaction_date, f.sku, quantity,
        ifnull(l.unit_cost, 0)::DECIMAL(10, 4) AS pinned_unit_cost, f.unit_cost AS final_unit_cost
    FROM (
        SELECT *, (
            SELECT max(d.drop_date) FROM cost_drops d
            WHERE merged AND d.drop_date <= s.drop_date AND (effective_date <= transaction_date
                OR d.drop_date = (SELECT min(drop_date) FROM cost_drops WHERE merged))) AS list_date
        FROM sales_fact_load s) f
    LEFT JOIN cost_lists l ON l.drop_date = list_date AND l.sku = f.sku)
WHERE pinned_unit_cost <> final_unit_cost
