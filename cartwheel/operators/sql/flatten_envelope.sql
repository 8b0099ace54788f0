SELECT event_id, event_type, "timestamp",
    CASE WHEN json_type(doc, '$.payload') = 'OBJECT'
        THEN struct_pack(user_id, item_id, category, price, quantity, rating, reason)
    END AS payload,
    topic
FROM ${parsed_log}
