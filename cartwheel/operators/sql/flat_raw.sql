-- The raw table with its payload flattened.
SELECT event_id, event_type, "timestamp", unnest(payload), topic, date FROM raw_events
