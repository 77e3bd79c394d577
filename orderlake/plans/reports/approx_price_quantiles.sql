SELECT category, count(*) AS n_items FROM first_items WHERE isfinite(price) GROUP BY category
