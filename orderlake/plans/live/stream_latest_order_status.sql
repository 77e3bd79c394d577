SELECT order_id,
       first(order_status ORDER BY sequence_number) AS first_status,
       last(order_status ORDER BY sequence_number) AS latest_status,
       max(sequence_number) AS last_sequence_number,
       last(arrival_ts ORDER BY sequence_number) AS last_arrival_ts,
       count(*) AS n_snapshots
FROM snapshots
GROUP BY order_id
