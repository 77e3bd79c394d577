WITH kept AS (SELECT * FROM first_orders WHERE order_status IS DISTINCT FROM 'canceled'),
days AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE
        AS backlog_date
    FROM kept
),
states AS (
    SELECT *, delivered_ts IS NULL OR delivered_ts::DATE > backlog_date AS is_open
    FROM days JOIN kept ON purchase_date <= backlog_date
)
SELECT backlog_date,
       count(*) FILTER (purchase_date = backlog_date) AS n_new,
       count(*) FILTER (is_open) AS n_open,
       count(*) FILTER (is_open AND estimated_ts::DATE < backlog_date) AS n_overdue
FROM states
GROUP BY backlog_date
