SELECT buyer_type, count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS share_of_base
FROM (
    SELECT if(count(*) > 1, 'Repeat Buyer', 'One-Time Buyer') AS buyer_type
    FROM raw_orders JOIN raw_customers USING (customer_id)
    GROUP BY customer_unique_id
)
GROUP BY buyer_type
ORDER BY buyer_type
