SELECT event_id, event_type, DATE '2025-03-17' AS date FROM bare_events
