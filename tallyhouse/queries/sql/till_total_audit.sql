SELECT store_id, date_trunc('month', transaction_date)::DATE AS month_start,
    count(till - total_amount) AS rows_checked,
    count(*) FILTER (till <> total_amount) AS wrong_totals,
    sum(greatest(till - total_amount, 0)) AS overstated,
    sum(greatest(total_amount - till, 0)) AS understated
FROM clean_transactions
JOIN (SELECT row_id, total_amount AS till FROM pos_transactions) USING (row_id)
GROUP BY ALL
