SELECT order_id, line_no AS payment_sequential, payment_type, payment_installments, payment_value
FROM bus_payments
