WITH delays AS (
    SELECT topic, epoch_us(broker_ts) - epoch_us(event_ts) AS delay,
        broker_ts >= (date + INTERVAL 26 HOUR) AT TIME ZONE 'UTC' AS is_missed
    FROM ${item_records}
    WHERE event_ts IS NOT NULL
)
SELECT topic, count(*) AS records, count(*) FILTER (delay < 0) AS early,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_us,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_us,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_us,
    max(delay) AS max_us, count(*) FILTER (is_missed) AS missed_nightly
FROM delays
GROUP BY topic
