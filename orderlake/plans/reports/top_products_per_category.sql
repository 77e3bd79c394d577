WITH products AS (
    SELECT category, product_id, count(*) AS n_items,
           coalesce(sum(price_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM first_items WHERE product_id <> '' GROUP BY ALL
)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INT
           AS rank_no,
       product_id, n_items, revenue
FROM products
QUALIFY rank_no <= 3
