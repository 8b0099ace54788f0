WITH usual AS (
    SELECT item_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM silver_events
    WHERE price > 0
    GROUP BY item_id
)
SELECT partition, "offset", item_id::BIGINT AS item_id, cents AS price, usual_price,
    CASE
        WHEN usual_price IS NULL THEN 'unknown'
        WHEN cents < usual_price * 0.5 THEN 'low'
        WHEN cents > usual_price * 2 THEN 'high'
        ELSE 'ok'
    END AS verdict
FROM ${item_records} LEFT JOIN usual USING (item_id)
WHERE topic = 'item_ordered' AND item_id IS NOT NULL AND cents IS NOT NULL
