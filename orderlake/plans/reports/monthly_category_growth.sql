WITH calendar AS (
    SELECT category,
           unnest(generate_series(min(purchase_month), max(purchase_month), INTERVAL 1 MONTH))::DATE
               AS purchase_month
    FROM sold_items GROUP BY category
),
months AS (
    SELECT category, purchase_month, coalesce(sum(price_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM calendar LEFT JOIN sold_items USING (category, purchase_month)
    GROUP BY ALL
)
SELECT *,
       (revenue - lag(revenue) OVER by_month)::DOUBLE
           / nullif(lag(revenue) OVER by_month, 0) AS growth,
       (sum(revenue) OVER by_month)::DECIMAL(28, 2) AS running_revenue
FROM months
WINDOW by_month AS (PARTITION BY category ORDER BY purchase_month)
