SELECT * EXCLUDE (route, event_date, step) FROM current_events
