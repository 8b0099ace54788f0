-- Every silver row with the number of its user's visit.
SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER in_time AS session_no
FROM (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
    FROM silver_events
)
WINDOW in_time AS (PARTITION BY user_id ORDER BY event_ts)
