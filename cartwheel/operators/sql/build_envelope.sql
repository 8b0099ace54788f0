SELECT event_id, event_type,
    strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00') AS "timestamp",
    user_id, item_id, category, price, quantity, rating, reason
FROM shop_activity
