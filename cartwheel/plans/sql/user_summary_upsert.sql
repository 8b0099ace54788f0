SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS events,
    count(DISTINCT date) AS active_days, count(*) FILTER (event_type = 'item_ordered') AS orders,
    ${order_revenue} AS revenue
FROM silver_events
GROUP BY user_id
