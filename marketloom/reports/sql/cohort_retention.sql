WITH dated AS (
    SELECT *, date_trunc('month', min(purchase_ts) OVER (PARTITION BY customer_unique_id)) AS cohort FROM purchases
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, purchase_ts)::INT AS months_since,
    count(DISTINCT customer_unique_id) AS active_buyers, cohort_size, active_buyers / cohort_size AS retention
FROM dated
JOIN (SELECT cohort, count(DISTINCT customer_unique_id) AS cohort_size FROM dated GROUP BY ALL) USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
