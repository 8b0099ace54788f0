SELECT topic, partition, "offset",
    CASE
        WHEN value IS NULL OR regexp_full_match(message, '[\s\v]*') THEN 'empty'
        WHEN message IS NULL THEN 'not_utf8'
        WHEN doc IS NULL THEN 'not_object'
        WHEN json_type(doc, '$.payload') NOT IN ('OBJECT', 'NULL')
            OR json_type(doc, '$.payload.price') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
            OR user_id IS NULL AND (doc ->> '$.payload.user_id') IS NOT NULL
            OR item_id IS NULL AND (doc ->> '$.payload.item_id') IS NOT NULL
            OR quantity IS NULL AND (doc ->> '$.payload.quantity') IS NOT NULL
            OR rating IS NULL AND (doc ->> '$.payload.rating') IS NOT NULL
            THEN 'bad_field'
    END AS problem,
    message, event_id
FROM ${item_records}
WHERE problem IS NOT NULL
