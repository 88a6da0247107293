SELECT
    category_name, sum(gmv)::DECIMAL(20, 2) AS total_revenue, count(DISTINCT order_id) AS total_orders,
    trunc(avg(review_score))::INT AS avg_rating
FROM delivered_rows
GROUP BY ALL
ORDER BY total_revenue DESC, category_name
LIMIT 10
