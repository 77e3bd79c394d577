SELECT i.order_id, i.line_no AS order_item_id,
       o.customer_id, c.cells[5] AS customer_state,
       i.product_id, d.cells[2] AS product_category_name,
       strftime(o.purchase_ts, '%Y%m%d')::INT AS purchase_date_key,
       strftime(o.approved_ts, '%Y%m%d')::INT AS approved_date_key,
       strftime(o.delivered_ts, '%Y%m%d')::INT AS delivered_date_key,
       o.order_status, i.seller_id,
       p.payment_type, p.line_no AS payment_sequential, p.payment_installments,
       i.price_amount AS item_price, i.freight_amount AS freight_value,
       p.paid_amount AS payment_value,
       o.delivery_days, o.delivery_delay_days
FROM bus_items i
JOIN bus_orders o ON o.order_id = i.order_id
JOIN last_lines c ON c.export = 'customers' AND c.id = o.customer_id
JOIN last_lines d ON d.export = 'products' AND d.id = i.product_id
LEFT JOIN bus_payments p ON p.order_id = i.order_id AND p.line_no = i.line_no
