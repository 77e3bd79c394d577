WITH products AS (
    SELECT product_id, sum(price_amount)::DECIMAL(28, 2) AS revenue
    FROM first_items WHERE product_id <> '' GROUP BY product_id HAVING revenue > 0
)
SELECT product_id, row_number() OVER by_rank AS rank_no, revenue,
       (sum(revenue) OVER by_rank)::DOUBLE / sum(revenue) OVER () AS cumulative_share,
       CASE
           WHEN (sum(revenue) OVER by_rank - revenue) * 100 < sum(revenue) OVER () * 80 THEN 'A'
           WHEN (sum(revenue) OVER by_rank - revenue) * 100 < sum(revenue) OVER () * 95 THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM products
WINDOW by_rank AS (ORDER BY revenue DESC, product_id)
