SELECT event_type AS topic, *,
    concat_ws(',',
        CASE WHEN user_id IS NOT NULL THEN 'user_id' END,
        CASE WHEN item_id IS NOT NULL THEN 'item_id' END,
        CASE WHEN category IS NOT NULL THEN 'category' END,
        CASE WHEN price IS NOT NULL THEN 'price' END,
        CASE WHEN quantity IS NOT NULL THEN 'quantity' END,
        CASE WHEN rating IS NOT NULL THEN 'rating' END,
        CASE WHEN reason IS NOT NULL THEN 'reason' END
    ) AS payload_keys
FROM ${shape_payload}
WHERE event_type IN ${event_types}
