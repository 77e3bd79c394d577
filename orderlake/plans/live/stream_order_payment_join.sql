SELECT o.order_id, p.line_no AS payment_sequential, p.order_id IS NOT NULL AS is_matched,
       o.arrival_ts AS order_arrival_ts, p.arrival_ts AS payment_arrival_ts, p.payment_value
FROM bus_orders o
LEFT JOIN bus_payments p ON p.order_id = o.order_id
    AND p.arrival_ts BETWEEN o.arrival_ts - INTERVAL 30 MINUTE AND o.arrival_ts + INTERVAL 30 MINUTE
