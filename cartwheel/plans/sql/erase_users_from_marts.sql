WITH kept AS (
    SELECT *, max(event_ts) FILTER (event_type = 'item_ordered')
        OVER (PARTITION BY user_id, item_id) AS ordered_at
    FROM ${numbered_visits}
    WHERE user_id NOT IN (77, 1003, 1012)
), grouped AS (
    SELECT 'user_totals' AS mart, user_id AS "user", NULL::BIGINT AS item, 0 AS visit, * FROM kept
    UNION ALL
    SELECT 'sessions', user_id, NULL, session_no, * FROM kept
    UNION ALL
    SELECT 'open_carts', user_id, item_id, 0, * FROM kept
    WHERE event_type = 'item_saved' AND coalesce(event_ts > ordered_at, true)
    UNION ALL
    SELECT 'item_sales', NULL, item_id, 0, * FROM kept WHERE event_type = 'item_ordered'
)
SELECT mart, "user" AS user_id, item AS item_id, min(event_ts) AS first_ts,
    max(event_ts) AS last_ts, count(*) AS events, ${order_revenue}::DECIMAL(38, 2) AS revenue
FROM grouped
GROUP BY mart, "user", item, visit
