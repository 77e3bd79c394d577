SELECT sequence_number, event_type, doc ->> 'event_time' AS event_time,
       order_id, customer_id, product_id, seller_id, doc ->> 'order_status' AS order_status,
       if(json_type(doc, '$.data') = 'OBJECT', len(json_keys(doc, '$.data'))::INT, NULL)
           AS n_data_fields,
       CASE event_type
           WHEN 'ORDER_SNAPSHOT' THEN 'orders'
           WHEN 'ITEM_ADDED' THEN 'items'
           WHEN 'PAYMENT_RECEIVED' THEN 'payments'
       END AS route
FROM typed_events
