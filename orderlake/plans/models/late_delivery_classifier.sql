SELECT order_id, delivery_delay_days > 0 AS is_late
FROM first_orders
WHERE purchase_date >= DATE '2024-11-01'
