WITH histories AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM silver_events
    WHERE event_type = 'item_viewed'
    GROUP BY user_id, item_id
    QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM histories AS a JOIN histories AS b ON a.item_id = b.item_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
