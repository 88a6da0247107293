WITH RECURSIVE subsets AS (
    SELECT order_id, [category_name] AS categories FROM basket_categories
    UNION ALL
    SELECT order_id, list_append(categories, category_name)
    FROM subsets JOIN basket_categories USING (order_id)
    WHERE category_name > categories[-1] AND len(categories) < 4
)
SELECT *
FROM (
    SELECT
        categories, len(categories)::INT AS bundle_size, count(*) AS baskets,
        count(*) / (SELECT count(DISTINCT order_id) FROM basket_categories) AS support
    FROM subsets
    GROUP BY categories
)
WHERE bundle_size >= 2 AND baskets >= 2 AND support >= 0.0002
