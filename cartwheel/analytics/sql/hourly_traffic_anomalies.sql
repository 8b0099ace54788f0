WITH counts AS (
    SELECT event_type, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour, count(*) AS n
    FROM silver_events
    GROUP BY ALL
), days AS (
    SELECT DISTINCT time_bucket(INTERVAL 24 HOUR, hour) AS day FROM counts
), grid AS (
    SELECT event_type, day + to_hours(h) AS hour_start, back
    FROM days, (SELECT DISTINCT event_type FROM counts),
        range(24) AS hours(h), range(8) AS days_ago(back)
    WHERE day >= (SELECT min(day) FROM days) + INTERVAL 168 HOUR
)
SELECT grid.event_type, hour_start,
    max(coalesce(n, 0)) FILTER (back = 0) AS events,
    median(coalesce(n, 0)) FILTER (back > 0)::BIGINT AS baseline,
    CASE
        WHEN events > 3 * baseline + 5 THEN 'spike'
        WHEN baseline > 3 * events + 5 THEN 'drop'
        ELSE 'normal'
    END AS status
FROM grid LEFT JOIN counts
    ON counts.event_type = grid.event_type AND hour = hour_start - to_hours(24 * back)
GROUP BY 1, 2
