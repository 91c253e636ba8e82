SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date, year(d)::INTEGER AS year,
    quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month, monthname(d) AS month_name,
    day(d)::INTEGER AS day, isodow(d)::INTEGER AS day_of_week, dayname(d) AS day_name,
    isodow(d) > 5 AS is_weekend,
    month(d) * 100 + day(d) IN (101, 102, 206, 425, 1225, 1226) AS is_nz_holiday,
    (SELECT count(*) FROM fact_rows r WHERE r.day = d) AS feed_rows
FROM (SELECT DATE '2026-01-01' + unnest(range(365))::INTEGER AS d)
