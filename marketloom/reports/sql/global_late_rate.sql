SELECT avg(is_late) AS late_delivery_rate FROM delivered_rows
