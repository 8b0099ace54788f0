WITH cells AS (
    SELECT topic,
        unnest([
            'user_id', 'item_id', 'category', 'price', 'quantity', 'rating', 'reason'
        ]) AS field,
        unnest([NULL, NULL, category, NULL, NULL, NULL, reason]) AS text,
        unnest([
            user_id, item_id, length(category), CASE WHEN isfinite(price) THEN price::DOUBLE END,
            quantity, rating, length(reason)
        ]) AS number
    FROM ${flat_raw}
)
SELECT topic, field, count(*) AS row_count, count(*) - count(number) AS null_count,
    greatest(count(DISTINCT text), count(DISTINCT number)) AS distinct_values,
    min(number) AS min_value, max(number) AS max_value
FROM cells
GROUP BY ALL
