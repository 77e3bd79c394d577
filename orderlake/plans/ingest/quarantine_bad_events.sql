SELECT sequence_number, reason, payload FROM judged_events WHERE reason IS NOT NULL
