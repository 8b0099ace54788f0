WITH pairs AS (
    SELECT min(event_ts) FILTER (event_type = 'item_viewed') AS viewed_at,
        list(event_ts) FILTER (event_type = 'item_clicked') AS clicks,
        list(event_ts) FILTER (event_type = 'item_saved') AS saves,
        list(event_ts) FILTER (event_type = 'item_ordered') AS purchases
    FROM silver_events
    GROUP BY user_id, item_id
    HAVING viewed_at IS NOT NULL
), clicked AS (
    SELECT *, list_min([t FOR t IN clicks IF t >= viewed_at]) AS clicked_at FROM pairs
), saved AS (
    SELECT *, list_min([t FOR t IN saves IF t >= clicked_at]) AS saved_at FROM clicked
), bought AS (
    SELECT *, list_min([t FOR t IN purchases IF t >= saved_at]) AS ordered_at,
        viewed_at + INTERVAL 168 HOUR AS deadline
    FROM saved
)
SELECT (viewed_at AT TIME ZONE 'UTC')::DATE AS view_day, count(*) AS viewed,
    count(*) FILTER (clicked_at <= deadline) AS clicked,
    count(*) FILTER (saved_at <= deadline) AS saved,
    count(*) FILTER (ordered_at <= deadline) AS ordered,
    ordered / viewed AS conversion
FROM bought
GROUP BY view_day
