SELECT * FROM clean_events WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
