SELECT
    seller_id, count(*) AS shipments, count(*) FILTER (hours_over > 0) AS missed, missed / shipments AS missed_rate,
    avg(hours_over) FILTER (hours_over > 0) AS avg_hours_over
FROM (
    SELECT seller_id, date_diff('microsecond', max(shipping_limit_date), carrier_ts) / 3600e6 AS hours_over
    FROM raw_order_items JOIN order_details USING (order_id)
    GROUP BY seller_id, order_id, carrier_ts
)
WHERE seller_id IS NOT NULL AND hours_over IS NOT NULL
GROUP BY seller_id
