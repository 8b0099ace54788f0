SELECT topic, event_id, event_type, "timestamp", unnest(payload)
FROM raw_events
WHERE starts_with(topic, 'item_')
    AND (coalesce(event_id, event_type, "timestamp") IS NOT NULL OR payload IS NOT NULL)
