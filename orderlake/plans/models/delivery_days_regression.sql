SELECT order_id, delivery_days FROM first_orders WHERE purchase_date >= DATE '2024-11-01'
