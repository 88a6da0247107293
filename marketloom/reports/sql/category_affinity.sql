SELECT a.category_name AS category_a, b.category_name AS category_b, count(*) AS times_bought_together
FROM known_items a JOIN known_items b USING (order_id)
WHERE category_a < category_b
GROUP BY ALL
ORDER BY times_bought_together DESC, category_a, category_b
LIMIT 5
