SELECT topic, event_id, date
FROM ${item_records} AS record
WHERE NOT EXISTS (
    FROM topic_log AS backlog
    WHERE backlog.topic = record.topic AND backlog.partition = record.partition
        AND backlog."offset" >= record."offset"
        AND backlog.broker_ts < TIMESTAMPTZ '2025-03-19 00:00:00+00'
)
