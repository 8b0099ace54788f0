SELECT ['day_category', 'day', 'category', 'total'][grouping(date, category) + 1] AS level,
    date, category, count(*) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
    ${order_revenue} AS revenue, count(DISTINCT user_id) AS buyers
FROM silver_events
WHERE event_type = 'item_ordered'
GROUP BY CUBE (date, category)
HAVING count(*) > 0
