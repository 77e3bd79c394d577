SELECT DISTINCT event_type, order_id, line_no FROM valid_events
