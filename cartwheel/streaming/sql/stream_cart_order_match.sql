WITH events AS (SELECT * FROM ${item_records} WHERE event_id <> '')
SELECT DISTINCT user_id::BIGINT AS user_id, item_id::BIGINT AS item_id,
    s.event_id AS save_id, s.event_ts AS saved_at, o.event_id AS order_id, o.event_ts AS ordered_at
FROM events AS s JOIN events AS o USING (user_id, item_id)
WHERE s.topic = 'item_saved' AND o.topic = 'item_ordered'
    AND o.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 1 HOUR
