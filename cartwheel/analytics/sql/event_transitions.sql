WITH steps AS (
    SELECT event_type, lag(event_type) OVER visit AS previous, lead(event_type) OVER visit AS next,
        (epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER visit) / 1e6 AS gap
    FROM ${numbered_visits}
    WINDOW visit AS (PARTITION BY user_id, session_no ORDER BY event_ts, event_id, date)
), moves AS (
    SELECT coalesce(previous, 'start') AS from_type, event_type AS to_type, gap FROM steps
    UNION ALL
    SELECT event_type, 'end', NULL FROM steps WHERE next IS NULL
)
SELECT from_type, to_type, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share, avg(gap) AS mean_gap_seconds
FROM moves
GROUP BY from_type, to_type
