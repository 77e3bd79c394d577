SELECT customer_id,
       (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
       count(DISTINCT order_id) AS frequency,
       coalesce(sum(price_amount), 0)::DECIMAL(28, 2) AS monetary
FROM first_orders LEFT JOIN first_items USING (order_id)
WHERE customer_id <> ''
GROUP BY customer_id
