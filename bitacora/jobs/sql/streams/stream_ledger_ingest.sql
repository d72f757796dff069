SELECT * FROM flat_events
