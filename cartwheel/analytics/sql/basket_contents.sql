-- The distinct items of every basket, and in how many baskets each of them lies.
SELECT *, count(*) OVER (PARTITION BY item_id) AS item_baskets
FROM (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, date) AS basket, item_id
    FROM silver_events
    WHERE event_type IN ('item_saved', 'item_ordered')
)
