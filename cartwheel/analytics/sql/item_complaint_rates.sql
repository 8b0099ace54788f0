WITH complaints AS (
    SELECT *, min(event_ts) OVER (PARTITION BY item_id, user_id) AS first_report
    FROM silver_events
    WHERE event_type = 'item_reported'
), purchases AS (
    SELECT * FROM silver_events WHERE event_type = 'item_ordered'
), items AS (
    SELECT item_id, count(*) AS reports, count(DISTINCT user_id) AS reporters,
        count(DISTINCT user_id) FILTER (EXISTS (
            FROM purchases AS p
            WHERE p.item_id = c.item_id AND p.user_id = c.user_id AND p.event_ts <= first_report
        )) AS buying_reporters,
        (SELECT count(*) FROM purchases AS p WHERE p.item_id = c.item_id) AS orders
    FROM complaints AS c
    GROUP BY item_id
)
SELECT *, reports / nullif(orders, 0) AS reports_per_order,
    (
        SELECT reason FROM complaints AS c
        WHERE c.item_id = items.item_id AND reason IS NOT NULL
        GROUP BY reason ORDER BY count(*) DESC, reason LIMIT 1
    ) AS top_reason
FROM items
