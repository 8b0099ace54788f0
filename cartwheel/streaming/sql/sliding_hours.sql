-- The starts of the four quarter-hourly hours that hold the instant "event_ts".
list_transform(
    range(4),
    lambda back: time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(15 * back)
)
