WITH objects AS (
    SELECT topic, broker_ts,
        unnest(['', 'payload.']) AS prefix, unnest([doc::JSON, (doc -> '$.payload')]) AS object
    FROM ${item_records}
), members AS (
    SELECT *, (object -> ('/' || name))::VARCHAR AS text
    FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS name FROM objects)
)
SELECT topic, prefix || name AS path,
    CASE
        WHEN regexp_full_match(text, '-?\d+') THEN 'integer'
        WHEN json_type(text) = 'DOUBLE' THEN 'decimal'
        WHEN json_type(text) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(text))
    END AS json_type,
    count(*) AS messages, min(broker_ts) AS first_seen,
    path IN (
        'event_id', 'event_type', 'timestamp', 'payload', 'payload.user_id', 'payload.item_id',
        'payload.category', 'payload.price', 'payload.quantity', 'payload.rating', 'payload.reason'
    ) AS in_schema
FROM members
GROUP BY 1, 2, 3
