SELECT item_id,
    last(category ORDER BY event_ts, event_id, date) FILTER (category IS NOT NULL) AS category,
    count(*) FILTER (event_type = 'item_viewed') AS views,
    count(*) FILTER (event_type = 'item_clicked') AS clicks,
    count(*) FILTER (event_type = 'item_liked') AS likes,
    count(*) FILTER (event_type = 'item_saved') AS saves,
    count(*) FILTER (event_type = 'item_ordered') AS orders,
    count(*) FILTER (event_type = 'item_rated') AS ratings,
    count(*) FILTER (event_type = 'item_reported') AS reports,
    count(DISTINCT user_id) AS users, clicks / nullif(views, 0) AS click_rate,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM silver_events
GROUP BY item_id
