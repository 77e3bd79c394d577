WITH timed AS (
    SELECT order_id, purchase_ts, max(purchase_ts) OVER (ORDER BY sequence_number) AS newest
    FROM snapshots
),
per_order AS (
    SELECT allowed_hours, order_id, count(order_id) AS n,
           count(*) FILTER (newest > purchase_ts + to_hours(allowed_hours)) AS late
    FROM (VALUES (0), (1), (24), (168), (720)) delays (allowed_hours) LEFT JOIN timed ON true
    GROUP BY ALL
)
SELECT allowed_hours, sum(n)::BIGINT AS n_snapshots, sum(late)::BIGINT AS n_late,
       count(order_id) FILTER (late = n) AS n_orders_lost
FROM per_order
GROUP BY allowed_hours
