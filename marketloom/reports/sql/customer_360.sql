SELECT persons.*, avg_review_score
FROM (
    SELECT
        customer_unique_id, count(*) AS orders, sum(gmv)::DECIMAL(20, 2) AS gmv,
        min(purchase_ts) AS first_purchase, max(purchase_ts) AS last_purchase,
        ((SELECT max(order_purchase_timestamp)::DATE FROM raw_orders) - max(purchase_date))::INT AS recency_days,
        first(customer_state ORDER BY purchase_ts DESC NULLS LAST, order_id) AS last_state
    FROM order_details
    GROUP BY customer_unique_id
) persons
JOIN (
    SELECT customer_unique_id, avg(review_score) AS avg_review_score FROM metric_rows GROUP BY ALL
) USING (customer_unique_id)
