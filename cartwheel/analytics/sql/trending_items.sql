WITH audiences AS (
    SELECT item_id,
        count(DISTINCT user_id) FILTER (age < 7) AS recent_viewers,
        count(DISTINCT user_id) FILTER (age BETWEEN 7 AND 13) AS earlier_viewers,
        (recent_viewers + 5) / (earlier_viewers + 5) AS growth
    FROM (SELECT *, max(date) OVER () - date AS age FROM silver_events)
    WHERE event_type = 'item_viewed'
    GROUP BY item_id
    HAVING recent_viewers > 0
)
SELECT row_number() OVER (ORDER BY growth DESC, recent_viewers DESC, item_id)::INT AS position, *
FROM audiences
QUALIFY position <= 100
