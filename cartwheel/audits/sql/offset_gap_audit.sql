SELECT topic, partition,
    lag("offset") OVER in_order + 1 AS first_missing,
    "offset" - 1 AS last_missing,
    "offset" - lag("offset") OVER in_order - 1 AS missing,
    lag(broker_ts) OVER in_order AS before_ts,
    broker_ts AS after_ts
FROM topic_log
WINDOW in_order AS (PARTITION BY topic, partition ORDER BY "offset")
QUALIFY missing > 0
