SELECT seller_id,
       count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders,
       coalesce(sum(price_amount), 0)::DECIMAL(28, 2) AS revenue,
       avg((carrier_ts > shipping_limit_ts)::INT) AS late_handover_rate,
       count(DISTINCT order_id) FILTER (delivery_delay_days > 0)
           / nullif(count(DISTINCT order_id) FILTER (delivery_delay_days IS NOT NULL), 0)
           AS late_delivery_rate
FROM sold_items
WHERE seller_id <> ''
GROUP BY seller_id
