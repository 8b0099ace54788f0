SELECT item_id::BIGINT AS item_id, window_start, count(DISTINCT user_id) AS reporters,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (SELECT *, unnest(${sliding_hours}) AS window_start FROM ${item_records})
WHERE topic = 'item_reported'
    AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
HAVING reporters >= 3
