SELECT topic, partition, count(*) AS records,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes, max("offset") + 1 AS next_offset
FROM topic_log
GROUP BY ALL
