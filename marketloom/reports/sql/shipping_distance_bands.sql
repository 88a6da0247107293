SELECT
    (floor(km / 250) * 250)::INT AS band_km, count(*) AS item_rows, avg(km) AS avg_km,
    avg(freight_value) AS avg_freight, avg(lead_days) AS avg_lead_days, avg(is_late) AS late_rate
FROM (
    SELECT
        freight_value, lead_days, is_late,
        2 * 6371 * asin(sqrt(
            sin((c.lat - s.lat) / 2) ^ 2 + cos(c.lat) * cos(s.lat) * sin((c.lng - s.lng) / 2) ^ 2
        )) AS km
    FROM raw_order_items
    JOIN delivered_orders USING (order_id)
    LEFT JOIN raw_sellers USING (seller_id)
    LEFT JOIN zip_radians s ON s.zip_code = seller_zip_code_prefix
    LEFT JOIN zip_radians c ON c.zip_code = customer_zip_code_prefix
)
GROUP BY ALL
