SELECT order_id,
       bool_or(event_type = 'ORDER_SNAPSHOT') AS has_snapshot,
       count(*) FILTER (event_type = 'ITEM_ADDED') AS n_items,
       count(*) FILTER (event_type = 'PAYMENT_RECEIVED') AS n_payments,
       sum(if(event_type = 'ITEM_ADDED',
              coalesce(price_amount, 0) + coalesce(freight_amount, 0), 0))
           ::DECIMAL(28, 2) AS billed,
       sum(if(event_type = 'PAYMENT_RECEIVED', coalesce(paid_amount, 0), 0))
           ::DECIMAL(28, 2) AS paid,
       has_snapshot AND n_items > 0 AND paid >= billed AS is_settled
FROM valid_events
WHERE copy_no = 1
GROUP BY order_id
