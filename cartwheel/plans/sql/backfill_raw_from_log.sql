WITH missing AS (
    SELECT topic, date FROM ${item_records} ANTI JOIN raw_events USING (event_id)
    WHERE event_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY broker_ts, topic, partition, "offset"
    ) = 1
)
SELECT topic, date,
    count(*) FILTER (NOT is_added) AS rows_before, count(*) FILTER (is_added) AS rows_added
FROM (
    SELECT topic, date, true AS is_added FROM missing
    UNION ALL
    SELECT nullif(topic, ''), date, false FROM raw_events
)
GROUP BY ALL
