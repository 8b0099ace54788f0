WITH sales AS (
    SELECT date_trunc('week', date)::DATE AS week, category, item_id,
        coalesce(sum(quantity), 0)::BIGINT AS units, ${order_revenue} AS revenue
    FROM silver_events
    WHERE event_type = 'item_ordered'
    GROUP BY ALL
)
SELECT week, category,
    row_number() OVER (PARTITION BY week, category ORDER BY revenue DESC, item_id)::INT AS position,
    item_id, units, revenue
FROM sales
QUALIFY position <= 5
