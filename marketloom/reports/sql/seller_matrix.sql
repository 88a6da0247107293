SELECT seller_id, orders, rating::DECIMAL(24, 12)::DECIMAL(12, 2) AS rating, seller_segment
FROM seller_segments SEMI JOIN raw_sellers USING (seller_id)
WHERE orders > 20
ORDER BY orders DESC, seller_id
LIMIT 30
