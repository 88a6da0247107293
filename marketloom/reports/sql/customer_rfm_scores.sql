SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY gmv) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT
        customer_unique_id, max(purchase_date) AS last_purchase_date, count(*) AS orders,
        sum(gmv)::DECIMAL(20, 2) AS gmv
    FROM purchases
    WHERE is_delivered = 1
    GROUP BY customer_unique_id
)
