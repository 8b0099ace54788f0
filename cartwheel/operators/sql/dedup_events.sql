SELECT * FROM ${flat_raw}
QUALIFY coalesce(event_id, '') = '' OR row_number() OVER (
    PARTITION BY event_id
    ORDER BY ${instant}, event_type, "timestamp",
        user_id, item_id, category, price, quantity, rating, reason, topic, date
) = 1
