SELECT event_type AS topic,
    '{' || concat_ws(',',
        '"event_id":' || to_json(event_id),
        '"event_type":' || to_json(event_type),
        '"timestamp":' || to_json("timestamp"),
        '"payload":{' || concat_ws(',',
            '"user_id":' || user_id,
            '"item_id":' || item_id,
            '"category":' || to_json(category),
            '"price":' || price,
            '"quantity":' || quantity,
            '"rating":' || rating,
            '"reason":' || to_json(reason)
        ) || '}'
    ) || '}' AS message
FROM ${shape_payload}
WHERE event_type IN ${event_types}
