SELECT
    d::DATE AS calendar_date, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
    day(d)::INT AS day_of_month, week(d)::INT AS iso_week, dayname(d) AS day_of_week, isodow(d) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS d FROM order_details)
