WITH categories AS (
    SELECT category, coalesce(sum(price_amount), 0)::DECIMAL(28, 2) AS revenue,
           count(*) AS n_items, count(DISTINCT order_id) AS n_orders
    FROM first_items GROUP BY category
)
SELECT (row_number() OVER (ORDER BY revenue DESC, category))::INT AS rank_no, *,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS share
FROM categories
QUALIFY rank_no <= 10
