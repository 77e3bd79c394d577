WITH merged AS (
    SELECT i.order_id, order_item_id, price_amount AS item_price, payment_type,
           paid_amount AS payment_value,
           (SELECT min(run_date) FROM loads
            WHERE greatest(i.ingested_at, o.ingested_at) < sees_before)
               AS loaded_on,
           (SELECT min(run_date) FROM loads WHERE p.ingested_at < sees_before) AS payment_seen_on
    FROM first_items i
    JOIN first_orders o ON o.order_id = i.order_id
    LEFT JOIN first_payments p ON p.order_id = i.order_id AND payment_sequential = order_item_id
)
SELECT * EXCLUDE (payment_seen_on),
       if(payment_seen_on IS NULL, NULL, greatest(loaded_on, payment_seen_on))
           AS payment_attached_on
FROM merged
