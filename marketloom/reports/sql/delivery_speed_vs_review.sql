SELECT delivery_speed_bucket, count(*) AS orders, trunc(avg(review_score))::INT AS avg_review_score
FROM delivered_rows
-- The speed bands, each with its first day.
ASOF JOIN (VALUES
    (0, '0-5 Days (Fast)'), (6, '6-10 Days (Normal)'), (11, '11-20 Days (Slow)'), (21, '20+ Days (Critical)')
) bands(first_day, delivery_speed_bucket) ON lead_days >= first_day
GROUP BY delivery_speed_bucket, first_day
ORDER BY avg_review_score DESC NULLS LAST, first_day
