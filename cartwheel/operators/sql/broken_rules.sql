-- The rules that a flat raw row breaks, joined by commas.
concat_ws(',',
    CASE WHEN event_id <> '' THEN NULL ELSE 'missing_event_id' END,
    CASE WHEN event_type IN ${event_types} THEN NULL ELSE 'unknown_type' END,
    CASE WHEN event_type = topic THEN NULL ELSE 'topic_mismatch' END,
    CASE WHEN ${instant} IS NULL THEN 'bad_timestamp' END,
    CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'missing_keys' END,
    CASE
        WHEN event_type = 'item_rated' AND rating BETWEEN 1 AND 5 THEN NULL
        WHEN event_type = 'item_rated' OR rating IS NOT NULL THEN 'bad_rating'
    END,
    CASE
        WHEN price IS NOT NULL AND quantity > 0 THEN NULL
        WHEN event_type = 'item_ordered' THEN 'bad_order'
    END,
    CASE
        WHEN reason IN ${report_reasons} THEN NULL
        WHEN event_type = 'item_reported' THEN 'bad_reason'
    END
)
