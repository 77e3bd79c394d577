WITH replayed AS (
    SELECT i.order_id, i.line_no AS order_item_id,
           {purchase_date_key: strftime(o.purchase_ts, '%Y%m%d')::INT,
            approved_date_key: strftime(o.approved_ts, '%Y%m%d')::INT,
            delivered_date_key: strftime(o.delivered_ts, '%Y%m%d')::INT,
            order_status: o.order_status, seller_id: i.seller_id, payment_type: p.payment_type,
            payment_sequential: p.line_no, payment_installments: p.payment_installments,
            item_price: i.price_amount, freight_value: i.freight_amount, payment_value: p.paid_amount,
            delivery_days: o.delivery_days, delivery_delay_days: o.delivery_delay_days} AS fresh
    FROM archived_events i
    JOIN archived_events o ON o.event_type = 'ORDER_SNAPSHOT' AND o.order_id = i.order_id
    LEFT JOIN archived_events p
        ON p.event_type = 'PAYMENT_RECEIVED' AND p.order_id = i.order_id AND p.line_no = i.line_no
    WHERE i.event_type = 'ITEM_ADDED'
), compared AS (
    SELECT *,
           struct_pack(purchase_date_key, approved_date_key, delivered_date_key, order_status,
                       seller_id, payment_type, payment_sequential, payment_installments, item_price,
                       freight_value, payment_value, delivery_days, delivery_delay_days) AS loaded,
           CASE WHEN purchase_date_key BETWEEN 20231002 AND 20231130 IS NOT TRUE THEN 'outside'
                WHEN fresh IS NULL THEN 'unmatched'
                WHEN fresh IS NOT DISTINCT FROM loaded THEN 'unchanged'
                ELSE 'corrected' END AS outcome
    FROM loaded_fact LEFT JOIN replayed USING (order_id, order_item_id)
)
SELECT transaction_key, order_id, order_item_id, customer_key, product_key,
       unnest(if(outcome = 'corrected', fresh, loaded)), outcome
FROM compared
