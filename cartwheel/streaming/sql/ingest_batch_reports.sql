SELECT if(broker_ts < TIMESTAMPTZ '2025-03-20 00:00:00+00', 0, 2)::BIGINT AS batch_id,
    count(*) AS row_count
FROM topic_log
WHERE starts_with(topic, 'item_')
GROUP BY ALL
