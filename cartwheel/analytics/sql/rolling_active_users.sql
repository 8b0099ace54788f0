WITH active AS (
    SELECT DISTINCT user_id, date, min(date) OVER (PARTITION BY user_id) AS first_date
    FROM silver_events
)
SELECT day AS date,
    count(DISTINCT user_id) FILTER (first_date = day) AS new_users,
    count(DISTINCT user_id) FILTER (active.date = day) AS users_1d,
    count(DISTINCT user_id) FILTER (active.date > day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT date AS day FROM active) JOIN active ON active.date BETWEEN day - 27 AND day
GROUP BY day
