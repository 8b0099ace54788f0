WITH cells AS (
    SELECT category, item_id, ln(price::DOUBLE) AS x,
        count(*) FILTER (event_type = 'item_viewed') AS w,
        count(*) FILTER (event_type = 'item_ordered') / w AS y
    FROM silver_events
    WHERE price > 0 AND category IN ('electronics', 'clothing', 'books', 'toys', 'food', 'sports')
    GROUP BY category, item_id, price
    HAVING w > 0
), centred AS (
    SELECT category, item_id, w,
        x - sum(w * x) OVER item / sum(w) OVER item AS dx,
        y - sum(w * y) OVER item / sum(w) OVER item AS dy
    FROM cells
    WINDOW item AS (PARTITION BY category, item_id)
    QUALIFY count(*) OVER item > 1
)
SELECT category, count(DISTINCT item_id) AS item_count, count(*) AS cells,
    sum(w)::BIGINT AS views, sum(w * dx * dy) / sum(w * dx * dx) AS slope
FROM centred
GROUP BY category
