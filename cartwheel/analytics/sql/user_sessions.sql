SELECT user_id, session_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events,
    count(DISTINCT item_id) AS distinct_items,
    count(*) FILTER (event_type = 'item_ordered') AS orders, ${order_revenue} AS revenue
FROM ${numbered_visits}
GROUP BY user_id, session_no
