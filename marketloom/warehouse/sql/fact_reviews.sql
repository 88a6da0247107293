SELECT
    order_id, review_id, review_score,
    coalesce(review_answer_timestamp, review_creation_date) AS reviewed_at,
    count(*) OVER (PARTITION BY order_id) AS review_count,
    if(review_score > 3, 'Promoter', if(review_score < 3, 'Detractor', 'Passive')) AS nps_bucket
FROM kept_reviews SEMI JOIN raw_orders USING (order_id)
QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY reviewed_at DESC NULLS LAST, review_id)
