WITH points AS (
    SELECT state, freight_value AS y, product_weight_g / 1000 AS x
    FROM sold_items WHERE product_weight_g > 0 AND isfinite(freight_value)
)
SELECT state,
       count(*) AS n_items,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS base_charge,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS rate_per_kg,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY state
