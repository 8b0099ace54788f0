SELECT event_id, event_type, 'unknown' AS topic FROM bare_events
