-- Definitions that every statement may use. They are put in front of it as common table expressions.
kept_reviews AS (
    SELECT *
    FROM raw_order_reviews
    WHERE review_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY review_id
        ORDER BY coalesce(review_answer_timestamp, review_creation_date) DESC NULLS LAST, order_id, review_score,
            review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
    )
),
latest_reviews AS (
    SELECT order_id, review_score,
        if(review_score > 3, 'Promoter', if(review_score < 3, 'Detractor', 'Passive')) AS nps_bucket
    FROM kept_reviews
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY coalesce(review_answer_timestamp, review_creation_date) DESC NULLS LAST, review_id
    )
),
named_products AS (
    SELECT p.*, coalesce(
        (SELECT min(product_category_name_english) FROM raw_category_translation t
         WHERE t.product_category_name = p.product_category_name),
        p.product_category_name,
        'Unknown'
    ) AS category_name
    FROM raw_products p
),
known_items AS (
    SELECT i.*, category_name FROM raw_order_items i JOIN named_products USING (product_id)
),
item_totals AS (
    SELECT order_id, sum(price) AS price, sum(freight_value) AS freight, count(*) AS units
    FROM raw_order_items
    GROUP BY ALL
),
primary_categories AS (
    SELECT order_id, first(category_name ORDER BY price DESC NULLS LAST, order_item_id, product_id) AS category_name
    FROM known_items
    GROUP BY ALL
),
order_details AS (
    SELECT
        order_id, customer_id, order_status,
        order_purchase_timestamp AS purchase_ts,
        order_approved_at AS approved_ts,
        order_delivered_carrier_date AS carrier_ts,
        order_delivered_customer_date AS delivered_ts,
        order_estimated_delivery_date AS estimated_ts,
        purchase_ts::DATE AS purchase_date,
        strftime(purchase_ts, '%Y-%m') AS purchase_month,
        customer_unique_id, customer_city, customer_state, customer_zip_code_prefix, category_name,
        coalesce(price, 0)::DECIMAL(20, 2) AS gmv,
        coalesce(freight, 0)::DECIMAL(20, 2) AS total_freight,
        coalesce(units, 0) AS items_count,
        if(delivered_ts >= purchase_ts, delivered_ts::DATE - purchase_date, NULL)::INT AS lead_days,
        (estimated_ts::DATE - delivered_ts::DATE)::INT AS gap_days,
        ((delivered_ts > estimated_ts) IS TRUE)::INT AS is_late,
        ((order_status = 'delivered') IS TRUE)::INT AS is_delivered,
        ((order_status IN ('canceled', 'unavailable')) IS TRUE)::INT AS is_canceled
    FROM raw_orders
    LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN item_totals USING (order_id)
    LEFT JOIN primary_categories USING (order_id)
),
delivered_orders AS (
    SELECT * FROM order_details WHERE is_delivered = 1
),
purchases AS (
    SELECT * FROM order_details WHERE customer_unique_id IS NOT NULL AND purchase_ts IS NOT NULL
),
metric_rows AS (
    SELECT d.*, review_score FROM order_details d LEFT JOIN kept_reviews USING (order_id)
),
delivered_rows AS (
    SELECT * FROM metric_rows WHERE is_delivered = 1
),
seller_revenues AS (
    SELECT seller_id, sum(price)::DECIMAL(20, 2) AS revenue FROM raw_order_items GROUP BY ALL
),
seller_ratings AS (
    SELECT seller_id, count(DISTINCT order_id) AS orders, avg(review_score) AS rating
    FROM raw_order_items LEFT JOIN kept_reviews USING (order_id)
    GROUP BY ALL
),
seller_segments AS (
    SELECT *, CASE WHEN orders <= 50 THEN 'Normal' WHEN rating < 3 THEN 'RISK' WHEN rating > 4.5 THEN 'STAR'
        ELSE 'Normal' END AS seller_segment
    FROM seller_ratings
),
basket_categories AS (
    SELECT DISTINCT order_id, category_name FROM known_items WHERE order_id IS NOT NULL
),
basket_products AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
product_pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS shared_orders
    FROM basket_products a JOIN basket_products b USING (order_id)
    WHERE a.product_id <> b.product_id
    GROUP BY ALL
),
zip_places AS (
    SELECT zip_code, lat, lng, city, state
    FROM (
        SELECT geolocation_zip_code_prefix AS zip_code, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
        FROM raw_geolocation
        GROUP BY ALL
    )
    JOIN (
        SELECT geolocation_zip_code_prefix AS zip_code, geolocation_city AS city, geolocation_state AS state,
            count(*) AS points
        FROM raw_geolocation
        GROUP BY ALL
    ) USING (zip_code)
    QUALIFY 1 = row_number() OVER (PARTITION BY zip_code ORDER BY points DESC, city, state)
),
zip_radians AS (
    SELECT zip_code, radians(lat) AS lat, radians(lng) AS lng FROM zip_places WHERE lat IS NOT NULL AND lng IS NOT NULL
),
current_updates AS (
    SELECT * FROM order_updates
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC)
),
current_orders AS (
    SELECT * FROM raw_orders ANTI JOIN current_updates USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, received_at) FROM current_updates
)
