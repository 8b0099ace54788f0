SELECT user_id::BIGINT AS user_id, item_id::BIGINT AS item_id,
    max(event_ts) FILTER (topic = 'item_saved') AS saved_at,
    max(event_ts) FILTER (topic = 'item_ordered') AS last_ordered_at
FROM ${item_records}
WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL
HAVING saved_at > coalesce(last_ordered_at, '-infinity')
