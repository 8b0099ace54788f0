SELECT item_id::BIGINT AS item_id, count(*) AS events,
    count(*) FILTER (topic = 'item_viewed') AS views,
    count(*) FILTER (topic = 'item_saved') AS saves,
    count(*) FILTER (topic = 'item_ordered') AS orders,
    coalesce(sum(quantity) FILTER (topic = 'item_ordered' AND quantity > 0), 0)::BIGINT AS units,
    max(broker_ts) AS last_seen
FROM ${item_records}
WHERE topic IN ${event_types} AND item_id IS NOT NULL
GROUP BY ALL
