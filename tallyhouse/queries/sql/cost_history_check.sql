WITH pairs AS (
    SELECT a.cost_key, a.sku, a.is_current AND b.is_current AS both_current,
        greatest(a.effective_from, b.effective_from)
            < least(a.effective_to, b.effective_to) AS share_a_day
    FROM legacy_cost_history a
    JOIN legacy_cost_history b ON a.sku = b.sku AND a.cost_key <> b.cost_key)
SELECT cost_key, 'bad_range' AS rule_name, sku
FROM legacy_cost_history WHERE effective_from >= effective_to
UNION
SELECT cost_key, 'current_not_open', sku
FROM legacy_cost_history WHERE is_current AND effective_to <> DATE '9999-12-31'
UNION
SELECT cost_key, 'several_current', sku FROM pairs WHERE both_current
UNION
SELECT cost_key, 'overlap', sku FROM pairs WHERE share_a_day
