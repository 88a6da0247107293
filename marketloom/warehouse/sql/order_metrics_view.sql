SELECT
    order_id, customer_id, order_status, purchase_date,
    purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts,
    customer_city, customer_state, category_name, gmv, total_freight, items_count,
    lead_days AS actual_lead_time_days, gap_days AS delivery_gap_days, is_late AS is_late_delivery, review_score,
    if(review_score > 3, 'Promoter', if(review_score < 3, 'Detractor', 'Passive')) AS nps_bucket
FROM metric_rows
