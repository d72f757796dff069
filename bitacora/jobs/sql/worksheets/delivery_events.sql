SELECT * EXCLUDE (source, loaded_at) FROM listed_events WHERE source = 'ae_raw'
