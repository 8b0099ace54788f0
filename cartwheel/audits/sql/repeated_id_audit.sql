SELECT event_id, count(*) AS copies, count(DISTINCT event) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [event_type]) > 1 THEN 'event_type' END,
        CASE WHEN count(DISTINCT ["timestamp"]) > 1 THEN 'timestamp' END,
        CASE WHEN count(DISTINCT [user_id]) > 1 THEN 'user_id' END,
        CASE WHEN count(DISTINCT [item_id]) > 1 THEN 'item_id' END,
        CASE WHEN count(DISTINCT [category]) > 1 THEN 'category' END,
        CASE WHEN count(DISTINCT [price]) > 1 THEN 'price' END,
        CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
        CASE WHEN count(DISTINCT [rating]) > 1 THEN 'rating' END,
        CASE WHEN count(DISTINCT [reason]) > 1 THEN 'reason' END,
        CASE WHEN count(DISTINCT [topic]) > 1 THEN 'topic' END,
        CASE WHEN count(DISTINCT [date]) > 1 THEN 'date' END
    ) AS differing
FROM ${flat_raw} AS event
WHERE event_id <> ''
GROUP BY event_id
HAVING copies > 1
