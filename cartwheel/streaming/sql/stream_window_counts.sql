SELECT topic, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, count(*) AS events
FROM ${item_records}
WHERE event_ts IS NOT NULL
GROUP BY ALL
