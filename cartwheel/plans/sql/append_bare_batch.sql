SELECT topic, date, event_type, count(*) AS row_count
FROM (
    SELECT 'unknown' AS topic, DATE '2025-03-17' AS date, event_type FROM bare_events
    UNION ALL
    SELECT nullif(topic, ''), ${written_date}, event_type FROM raw_events
)
GROUP BY ALL
