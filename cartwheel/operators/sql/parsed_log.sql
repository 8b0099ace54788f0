-- Every record with its text, its JSON object and the fields that the event schema reads from it.
WITH decoded AS (
    SELECT *, TRY(decode(value)) AS message FROM topic_log
), documents AS (
    SELECT *, CASE WHEN TRY(json_type(message)) = 'OBJECT' THEN message END AS doc FROM decoded
), fields AS (
    SELECT *,
        doc ->> '$.event_id' AS event_id,
        doc ->> '$.event_type' AS event_type,
        doc ->> '$.timestamp' AS "timestamp",
        TRY_CAST(regexp_extract(doc -> '$.payload.user_id', '^-?\d+$') AS INT) AS user_id,
        TRY_CAST(regexp_extract(doc -> '$.payload.item_id', '^-?\d+$') AS INT) AS item_id,
        doc ->> '$.payload.category' AS category,
        TRY_CAST(regexp_extract(doc -> '$.payload.price', '^-?\d.*') AS FLOAT) AS price,
        TRY_CAST(regexp_extract(doc -> '$.payload.quantity', '^-?\d+$') AS INT) AS quantity,
        TRY_CAST(regexp_extract(doc -> '$.payload.rating', '^-?\d+$') AS INT) AS rating,
        doc ->> '$.payload.reason' AS reason
    FROM documents
)
SELECT *, ${written_date} AS date, ${instant} AS event_ts, ${cents} AS cents FROM fields
