SELECT s.event_id, s.date, s.user_id, s.item_id, s.price, s.event_ts AS saved_at,
    min(o.event_ts) AS recovered_at
FROM silver_events AS s LEFT JOIN silver_events AS o
    ON o.event_type = 'item_ordered' AND o.user_id = s.user_id AND o.item_id = s.item_id
        AND o.event_ts >= s.event_ts
WHERE s.event_type = 'item_saved'
    AND s.event_ts + INTERVAL 24 HOUR <= (SELECT max(event_ts) FROM silver_events)
GROUP BY ALL
HAVING coalesce(recovered_at > saved_at + INTERVAL 24 HOUR, true)
