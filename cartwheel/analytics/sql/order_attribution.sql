SELECT o.event_id, o.date, o.user_id, o.item_id, count(t.event_id) AS touches,
    last(t.event_id ORDER BY t.event_ts, t.event_id, t.date) AS touch_id,
    last(t.event_type ORDER BY t.event_ts, t.event_id, t.date) AS touch_type,
    min(epoch_us(o.event_ts) - epoch_us(t.event_ts)) AS lag_us
FROM silver_events AS o LEFT JOIN silver_events AS t
    ON t.event_type IN ('item_viewed', 'item_clicked', 'item_liked', 'item_saved')
        AND t.user_id = o.user_id AND t.item_id = o.item_id
        AND t.event_ts < o.event_ts AND t.event_ts >= o.event_ts - INTERVAL 168 HOUR
WHERE o.event_type = 'item_ordered'
GROUP BY o.event_id, o.date, o.user_id, o.item_id
