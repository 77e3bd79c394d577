WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM stg_items JOIN latest_products USING (product_id)
    WHERE product_category_name <> ''
),
subsets (order_id, chosen) AS (
    SELECT order_id, [category] FROM members
    UNION ALL
    SELECT s.order_id, list_append(chosen, category)
    FROM subsets s JOIN members m ON m.order_id = s.order_id AND category > chosen[-1]
)
SELECT array_to_string(chosen, '|') AS categories, len(chosen)::INT AS set_size,
       count(*) AS n_baskets,
       count(*) / (SELECT count(DISTINCT order_id) FROM members) AS support
FROM subsets
GROUP BY chosen
HAVING n_baskets >= 3 AND n_baskets * 2000 >= (SELECT count(DISTINCT order_id) FROM members)
