SELECT
    order_id,
    (coalesce(price, 0) + coalesce(freight, 0))::DECIMAL(20, 2) AS amount_due,
    coalesce(paid, 0)::DECIMAL(20, 2) AS amount_paid,
    CASE WHEN units IS NULL THEN 'no_items' WHEN payments IS NULL THEN 'no_payment'
        ELSE ['underpaid', 'settled', 'overpaid'][sign(amount_paid - amount_due) + 2] END AS settlement
FROM item_totals
FULL JOIN (
    SELECT order_id, sum(payment_value) AS paid, count(*) AS payments FROM raw_order_payments GROUP BY ALL
) USING (order_id)
WHERE order_id IS NOT NULL
