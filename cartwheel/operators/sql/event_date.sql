SELECT event_id, "timestamp", ${written_date} AS date FROM raw_events
