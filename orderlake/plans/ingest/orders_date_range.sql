SELECT purchase_date, order_id, customer_id, order_status, purchase_ts, delivered_ts, ingested_at
FROM measured_orders
WHERE purchase_date BETWEEN DATE '2024-10-07' AND DATE '2024-10-13'
