WITH daily AS (
    SELECT seller_id, purchase_date, coalesce(sum(price_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM sold_items WHERE seller_id <> '' GROUP BY ALL
)
SELECT *,
       (sum(revenue) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(28, 2) AS revenue_7d,
       (sum(revenue) OVER (by_day RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(28, 2) AS revenue_28d
FROM daily
WINDOW by_day AS (PARTITION BY seller_id ORDER BY purchase_date)
