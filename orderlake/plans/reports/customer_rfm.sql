WITH persons AS (
    SELECT person AS customer_unique_id,
           (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
           count(DISTINCT order_id) AS frequency,
           coalesce(sum(price_amount), 0)::DECIMAL(28, 2) AS monetary
    FROM first_orders LEFT JOIN first_items USING (order_id)
    WHERE person IS NOT NULL
    GROUP BY person
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM persons
