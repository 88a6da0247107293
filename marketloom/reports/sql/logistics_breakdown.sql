SELECT customer_state, (trunc(COLUMNS('days_.*'))::BIGINT * 1000000 // 24 * 0.000001)::DECIMAL(18, 6) AS "\0"
FROM (
    SELECT
        customer_state,
        avg(date_diff('hour', purchase_ts, approved_ts)) AS days_to_approve,
        avg(date_diff('hour', approved_ts, carrier_ts)) AS days_to_pack,
        avg(date_diff('hour', carrier_ts, delivered_ts)) AS days_in_transit
    FROM delivered_rows
    GROUP BY ALL
)
ORDER BY 4 DESC NULLS LAST, customer_state
LIMIT 5
