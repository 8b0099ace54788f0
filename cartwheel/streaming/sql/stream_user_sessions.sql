WITH marked AS (
    SELECT user_id::BIGINT AS user_id, event_ts, topic,
        event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
    FROM ${item_records}
    WHERE topic IN ${event_types} AND event_ts IS NOT NULL AND user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER in_time AS visit
    FROM marked
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_ts)
)
SELECT user_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events,
    bool_or(topic = 'item_ordered') AS ordered
FROM numbered
GROUP BY user_id, visit
