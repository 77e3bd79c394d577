SELECT sequence_number, order_id,
       lag(order_status) OVER (PARTITION BY order_id ORDER BY sequence_number) AS from_status,
       order_status AS to_status, arrival_ts
FROM snapshots
QUALIFY copy_no > 1 AND from_status IS DISTINCT FROM to_status
