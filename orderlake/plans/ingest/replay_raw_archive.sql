SELECT event_type, order_id, line_no, count(*) AS n_copies FROM valid_events GROUP BY ALL
