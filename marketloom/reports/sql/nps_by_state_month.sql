SELECT *, 100 * (promoters - detractors) / (promoters + passives + detractors) AS nps
FROM (
    SELECT
        customer_state, purchase_month,
        count(*) FILTER (review_score > 3) AS promoters,
        count(*) FILTER (coalesce(review_score, 3) = 3) AS passives,
        count(*) FILTER (review_score < 3) AS detractors
    FROM kept_reviews JOIN order_details USING (order_id)
    GROUP BY ALL
)
