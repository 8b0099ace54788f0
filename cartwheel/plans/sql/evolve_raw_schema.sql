SELECT event_id, event_type, "timestamp",
    TRY_CAST(regexp_extract(doc -> '$.schema_version', '^-?\d+$') AS INT) AS schema_version,
    doc ->> '$.client.app' AS client_app,
    TRY_CAST(regexp_extract(doc -> '$.client.build', '^-?\d+$') AS INT) AS client_build,
    TRY_CAST(regexp_extract(doc -> '$.payload.user_id', '^-?\d+$') AS BIGINT) AS user_id,
    item_id, category, price, quantity, rating, reason,
    TRY_CAST(regexp_extract(doc -> '$.payload.gift', '^(true|false)$') AS BOOLEAN) AS gift,
    CASE WHEN json_type(doc, '$.payload.tags') = 'ARRAY'
        THEN coalesce(array_to_string(doc ->> '$.payload.tags[*]', ','), '')
    END AS tags,
    doc ->> '$.payload.comment' AS comment,
    topic, date
FROM ${item_records}
UNION ALL BY NAME
SELECT * REPLACE (nullif(topic, '') AS topic) FROM ${flat_raw}
