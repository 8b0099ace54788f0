WITH counted AS (
    SELECT user_id, event_ts,
        count(*) OVER (
            PARTITION BY user_id ORDER BY epoch_us(event_ts) RANGE 59999999 PRECEDING
        ) AS in_minute
    FROM silver_events
)
SELECT user_id, count(*) AS events, max(in_minute) AS peak,
    first(event_ts ORDER BY in_minute DESC, event_ts) AS peak_at, peak >= 20 AS suspect
FROM counted
GROUP BY user_id
