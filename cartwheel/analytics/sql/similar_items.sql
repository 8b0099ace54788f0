WITH fans AS (
    SELECT item_id, user_id, count(*) OVER (PARTITION BY item_id) AS audience
    FROM silver_events
    WHERE event_type IN ('item_liked', 'item_saved', 'item_ordered')
    GROUP BY item_id, user_id
), pairs AS (
    SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS shared,
        count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM fans AS a JOIN fans AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.audience, b.audience
    HAVING count(*) >= 2
)
SELECT item_id, row_number() OVER nearest_first::INT AS position, neighbour_id, shared, similarity
FROM pairs
WINDOW nearest_first AS (PARTITION BY item_id ORDER BY similarity DESC, neighbour_id)
QUALIFY position <= 5
