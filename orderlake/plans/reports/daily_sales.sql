SELECT purchase_date,
       count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_id) AS n_customers,
       count(order_item_id) AS n_items,
       coalesce(sum(price_amount), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(freight_amount), 0)::DECIMAL(28, 2) AS freight
FROM first_orders LEFT JOIN first_items USING (order_id)
GROUP BY purchase_date
