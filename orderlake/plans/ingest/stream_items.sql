SELECT order_id, line_no AS order_item_id, product_id, seller_id, shipping_limit_ts,
       price, freight_value
FROM bus_items
