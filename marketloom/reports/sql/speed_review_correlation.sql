SELECT
    customer_state, count(*) AS pairs, avg(lead_days) AS avg_lead_days, avg(review_score) AS avg_score,
    if(count(DISTINCT lead_days) > 1 AND count(DISTINCT review_score) > 1, corr(lead_days, review_score), NULL)
        AS correlation
FROM delivered_rows
WHERE lead_days IS NOT NULL AND review_score IS NOT NULL
GROUP BY ALL
