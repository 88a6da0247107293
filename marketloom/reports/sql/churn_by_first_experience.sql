SELECT
    CASE WHEN is_delivered = 0 THEN 'undelivered' WHEN is_late = 1 THEN 'late' ELSE 'not_late' END AS delivery,
    nps_bucket,
    EXISTS (
        FROM raw_order_items i JOIN raw_sellers USING (seller_id) JOIN seller_segments USING (seller_id)
        WHERE i.order_id = firsts.order_id AND seller_segment = 'RISK'
    ) AS risk_seller,
    count(*) AS buyers, avg((orders = 1)::INT) AS churn_rate,
    sum(gmv)::DECIMAL(20, 2) AS first_gmv, sum(spent - gmv)::DECIMAL(20, 2) AS later_gmv,
    sum(spent)::DOUBLE / count(*) AS lifetime_value
FROM (
    SELECT *, count(*) OVER person AS orders, sum(gmv) OVER person AS spent
    FROM purchases
    WINDOW person AS (PARTITION BY customer_unique_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id)
) firsts
LEFT JOIN latest_reviews USING (order_id)
GROUP BY 1, 2, 3
