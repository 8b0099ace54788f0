SELECT topic, partition, "offset", event_id, event_type, "timestamp",
    user_id, item_id, category, price, quantity, rating, reason
FROM ${parsed_log}
