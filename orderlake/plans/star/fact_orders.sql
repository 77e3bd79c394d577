WITH items AS (
    SELECT order_id, count(*) AS n, count(DISTINCT seller_id) AS sellers,
           sum(price_amount) AS prices, sum(freight_amount) AS freight
    FROM first_items GROUP BY order_id
),
payments AS (
    SELECT order_id, count(*) AS n, sum(paid_amount) AS paid FROM first_payments GROUP BY order_id
)
SELECT order_id, customer_id, order_status,
       strftime(purchase_ts, '%Y%m%d')::INT AS purchase_date_key,
       coalesce(items.n, 0) AS n_items,
       coalesce(sellers, 0) AS n_sellers,
       coalesce(payments.n, 0) AS n_payments,
       coalesce(prices, 0)::DECIMAL(28, 2) AS items_total,
       coalesce(freight, 0)::DECIMAL(28, 2) AS freight_total,
       coalesce(paid, 0)::DECIMAL(28, 2) AS paid_total,
       delivery_days, delivery_delay_days
FROM first_orders LEFT JOIN items USING (order_id) LEFT JOIN payments USING (order_id)
