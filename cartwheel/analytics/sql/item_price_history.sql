WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER in_order AS is_change
    FROM silver_events
    WHERE price IS NOT NULL
    WINDOW in_order AS (PARTITION BY item_id ORDER BY event_ts, event_id, date)
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER in_order AS version
    FROM marked
    WINDOW in_order AS (PARTITION BY item_id ORDER BY event_ts, event_id, date)
)
SELECT item_id, version, price, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY item_id ORDER BY version) AS valid_to,
    count(*) AS events
FROM numbered
GROUP BY item_id, version, price
