SELECT state,
       count(*) AS n_orders,
       count(*) FILTER (delivery_delay_days > 0) AS n_late,
       n_late / n_orders AS late_rate,
       avg(delivery_delay_days) AS avg_delay_days,
       avg(delivery_days) AS avg_delivery_days
FROM first_orders
WHERE delivery_delay_days IS NOT NULL
GROUP BY state
