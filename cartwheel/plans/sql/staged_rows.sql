-- The silver rows that the flat raw rows of a relation named "arrived" become.
SELECT * FROM (
    SELECT event_id, event_type, ${instant} AS event_ts, user_id::BIGINT AS user_id,
        item_id::BIGINT AS item_id, category, ${cents} AS price, quantity, rating, reason, date
    FROM arrived
    WHERE date IS NOT NULL AND ${broken_rules} = ''
)
QUALIFY row_number() OVER (
    PARTITION BY event_id, date
    ORDER BY event_ts, event_type, user_id, item_id, category, price, quantity, rating, reason
) = 1
