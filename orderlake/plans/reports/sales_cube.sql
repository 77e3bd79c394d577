SELECT purchase_month, state, category,
       count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders,
       coalesce(sum(price_amount), 0)::DECIMAL(28, 2) AS revenue
FROM sold_items
GROUP BY CUBE (purchase_month, state, category)
HAVING n_items > 0
