WITH aged AS (
    SELECT category, purchase_date, max(purchase_date) OVER () - 28 AS train_end FROM sold_items
),
wanted AS (
    SELECT category, train_end + unnest(range(1, 29))::INT AS purchase_date
    FROM (SELECT DISTINCT category, train_end FROM aged WHERE purchase_date <= train_end)
)
SELECT category, purchase_date AS forecast_date, count(train_end) AS actual_items
FROM wanted LEFT JOIN aged USING (category, purchase_date)
GROUP BY ALL
