SELECT year(purchase_ts)::INT AS calendar_year, quarter(purchase_ts)::INT AS quarter_no,
       customer_state, product_category_name,
       count(*) AS n_items,
       coalesce(sum(price_amount), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(freight_amount), 0)::DECIMAL(28, 2) AS freight,
       coalesce(sum(paid_amount), 0)::DECIMAL(28, 2) AS paired_payments,
       avg(delivery_days) AS avg_delivery_days
FROM sold_items i
JOIN latest_customers USING (customer_id)
JOIN latest_products USING (product_id)
LEFT JOIN first_payments p ON p.order_id = i.order_id AND payment_sequential = order_item_id
GROUP BY ALL
