WITH sales AS (
    SELECT DISTINCT event_id, event_ts, category, cents, quantity
    FROM ${item_records}
    WHERE topic = 'item_ordered' AND event_id <> '' AND quantity > 0
        AND event_ts IS NOT NULL AND cents IS NOT NULL
)
SELECT window_start, category, count(*) AS orders, sum(quantity)::BIGINT AS units,
    sum(cents::DECIMAL(24, 2) * quantity) AS revenue
FROM (SELECT *, unnest(${sliding_hours}) AS window_start FROM sales)
GROUP BY ALL
