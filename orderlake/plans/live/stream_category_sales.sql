SELECT date_trunc('hour', arrival_ts) AS hour_start,
       coalesce(nullif(product_category_name, ''), 'unknown') AS category,
       count(*) AS n_items,
       coalesce(sum(price_amount), 0)::DECIMAL(28, 2) AS revenue
FROM bus_items LEFT JOIN latest_products USING (product_id)
GROUP BY ALL
