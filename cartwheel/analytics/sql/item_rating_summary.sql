WITH kept AS (
    SELECT item_id, rating,
        EXISTS (
            FROM silver_events AS o
            WHERE o.event_type = 'item_ordered' AND o.user_id = r.user_id
                AND o.item_id = r.item_id AND o.event_ts <= r.event_ts
        ) AS is_verified
    FROM silver_events AS r
    WHERE event_type = 'item_rated' AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY event_ts DESC, event_id DESC, date DESC
    ) = 1
)
SELECT item_id, count(*) AS raters,
    count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
    count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
    count(*) FILTER (rating = 5) AS stars_5, avg(rating) AS mean_rating,
    (sum(rating) + 10 * (SELECT avg(rating) FROM kept)) / (count(*) + 10) AS smoothed_rating,
    count(*) FILTER (is_verified) AS verified
FROM kept
GROUP BY item_id
