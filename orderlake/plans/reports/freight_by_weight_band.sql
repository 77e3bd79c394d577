SELECT state,
       CASE
           WHEN product_weight_g >= 10000 THEN 10000
           WHEN product_weight_g >= 5000 THEN 5000
           WHEN product_weight_g >= 2000 THEN 2000
           WHEN product_weight_g >= 1000 THEN 1000
           WHEN product_weight_g >= 500 THEN 500
           WHEN product_weight_g > 0 THEN 0
       END AS band_from_g,
       count(*) AS n_items,
       coalesce(sum(freight_amount), 0)::DECIMAL(28, 2) AS freight,
       coalesce(sum(price_amount), 0)::DECIMAL(28, 2) AS revenue,
       freight::DOUBLE / nullif(revenue, 0) AS freight_ratio
FROM sold_items
GROUP BY state, band_from_g
