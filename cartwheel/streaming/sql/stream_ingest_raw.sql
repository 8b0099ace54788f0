SELECT event_id, event_type, "timestamp",
    user_id, item_id, category, price, quantity, rating, reason, topic, date
FROM ${item_records}
