WITH moves AS (
    SELECT *, address IS DISTINCT FROM lag(address) OVER history AS has_moved
    FROM (SELECT *, [customer_zip_code_prefix, customer_city, customer_state] AS address FROM purchases)
    WINDOW history AS (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id)
),
versions AS (
    SELECT *, sum(has_moved::INT) OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id)::INT AS version
    FROM moves
)
SELECT
    customer_unique_id, version, customer_zip_code_prefix, customer_city, customer_state,
    min(purchase_ts) AS valid_from,
    lead(min(purchase_ts)) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to,
    count(*) AS orders
FROM versions
GROUP BY customer_unique_id, version, customer_zip_code_prefix, customer_city, customer_state
