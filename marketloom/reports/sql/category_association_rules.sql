WITH shares AS (
    SELECT category_name, count(*) AS holding, (SELECT count(DISTINCT order_id) FROM basket_categories) AS all_baskets
    FROM basket_categories
    GROUP BY category_name
),
pairs AS (
    SELECT a.category_name AS antecedent, b.category_name AS consequent, count(*) AS baskets
    FROM basket_categories a JOIN basket_categories b USING (order_id)
    WHERE antecedent <> consequent
    GROUP BY ALL
)
SELECT
    pairs.*, baskets / a.all_baskets AS support, baskets / a.holding AS confidence,
    confidence / (c.holding / c.all_baskets) AS lift
FROM pairs JOIN shares a ON a.category_name = antecedent JOIN shares c ON c.category_name = consequent
