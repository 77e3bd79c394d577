SELECT order_id, customer_id, order_status,
       purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts,
       purchase_ts::DATE AS purchase_date, delivery_days, delivery_delay_days
FROM bus_orders
