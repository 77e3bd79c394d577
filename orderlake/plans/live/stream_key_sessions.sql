WITH paused AS (
    SELECT *, arrival_ts - lag(arrival_ts) OVER by_time > INTERVAL 30 MINUTE AS after_gap
    FROM bus_objects WINDOW by_time AS (PARTITION BY partition_key ORDER BY arrival_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER by_time AS session_no
    FROM paused WINDOW by_time AS (PARTITION BY partition_key ORDER BY arrival_ts)
)
SELECT partition_key, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       count(*) AS n_records, sum(n_bytes)::BIGINT AS n_bytes
FROM numbered
GROUP BY partition_key, session_no
