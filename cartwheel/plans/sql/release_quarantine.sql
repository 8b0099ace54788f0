WITH arrived AS (
    SELECT *, date IS NOT NULL AND ${broken_rules} = '' AS was_valid,
        to_timestamp(0) + to_milliseconds(TRY_CAST(regexp_extract("timestamp", '^\d{13}$') AS BIGINT))
            AS from_millis
    FROM ${flat_raw}
), tidied AS (
    SELECT * REPLACE (
        translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS event_type,
        translate(trim(reason, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS reason,
        coalesce(strftime(from_millis, '%Y-%m-%dT%H:%M:%S.%fZ'), "timestamp") AS "timestamp",
        coalesce(from_millis::DATE, date) AS date
    )
    FROM arrived
    WHERE NOT was_valid
), mended AS (
    SELECT *, ${instant} AS event_ts, date IS NOT NULL AND ${broken_rules} = '' AS is_valid
    FROM (SELECT * REPLACE (if(event_type = 'item_rated', rating, NULL) AS rating) FROM tidied)
)
SELECT event_id, event_type, event_ts, rating, reason, date,
    CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN is_staged IS NULL AND row_number() OVER (
            PARTITION BY event_id, date, is_valid ORDER BY event_ts, event_type, rating, reason
        ) = 1 THEN 'released'
        ELSE 'duplicate'
    END AS outcome
FROM mended
LEFT JOIN (SELECT DISTINCT event_id, date, true AS is_staged FROM arrived WHERE was_valid)
    USING (event_id, date)
