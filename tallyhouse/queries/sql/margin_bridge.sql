-- Money is counted in ten-thousandths, as integers.
WITH lines AS (
    SELECT date_trunc('month', transaction_date)::DATE AS sold_in, sku, category, quantity,
        is_orphan_cost AS orphan, (total_amount::DECIMAL(30, 2) * 10000)::HUGEINT AS revenue,
        quantity * (unit_cost::DECIMAL(20, 4) * 10000)::HUGEINT AS cost
    FROM sales_fact_load JOIN product_dim_upsert USING (sku)),
months AS (
    SELECT unnest(generate_series(min(sold_in) + INTERVAL 1 MONTH, max(sold_in), INTERVAL 1 MONTH))
        ::DATE AS month_start
    FROM lines),
sums AS (
    SELECT month_start, category, sku,
        sum(if(sold_in < month_start AND NOT orphan, quantity, 0)) AS q0,
        sum(if(sold_in < month_start AND NOT orphan, revenue, 0)) AS r0,
        sum(if(sold_in < month_start, cost, 0)) AS c0,
        sum(if(sold_in < month_start AND orphan, revenue, 0)) AS u0,
        sum(if(sold_in = month_start AND NOT orphan, quantity, 0)) AS q1,
        sum(if(sold_in = month_start AND NOT orphan, revenue, 0)) AS r1,
        sum(if(sold_in = month_start, cost, 0)) AS c1,
        sum(if(sold_in = month_start AND orphan, revenue, 0)) AS u1
    FROM months JOIN lines ON date_diff('month', sold_in, month_start) IN (0, 1)
    GROUP BY month_start, category, sku),
valued AS (
    SELECT *, q0 > 0 AND q1 > 0 AS kept,
        if(kept, sign(r0) * ((2 * q1 * abs(r0) + q0) // (2 * q0)), 0) AS a,
        if(kept, sign(c0) * ((2 * q1 * abs(c0) + q0) // (2 * q0)), 0) AS b
    FROM sums),
effects AS (
    SELECT month_start, category, sum(r0 - c0 + u0) AS previous_margin,
        sum(if(kept, r1 - a, 0)) AS price_effect, sum(if(kept, b - c1, 0)) AS cost_effect,
        sum(if(kept, a - b - r0 + c0, 0)) AS volume_effect,
        sum(if(kept, 0, r1 - c1 - r0 + c0)) AS assortment_effect,
        sum(u1 - u0) AS uncosted_effect, sum(r1 - c1 + u1) AS gross_margin
    FROM valued GROUP BY month_start, category)
SELECT month_start, category, COLUMNS('.*_(effect|margin)')::DECIMAL(33, 0) * 0.0001
FROM effects
