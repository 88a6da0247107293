SELECT dayname(purchase_ts) AS day_of_week, hour(purchase_ts)::INT AS hour_of_day, count(*) AS orders
FROM metric_rows
GROUP BY ALL
ORDER BY orders DESC, day_of_week, hour_of_day
