SELECT
    product_id, partner_id,
    row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, partner_id)::INT AS position,
    shared_orders, shared_orders / holding AS confidence
FROM product_pairs JOIN (SELECT product_id, count(*) AS holding FROM basket_products GROUP BY ALL) USING (product_id)
QUALIFY position <= 5
