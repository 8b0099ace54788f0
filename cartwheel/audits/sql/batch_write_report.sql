WITH placed AS (
    SELECT topic, min(batch_id) AS batch_id, any_value(octet_length(value)) AS size
    FROM topic_log JOIN checkpoint_offsets USING (topic, partition)
    WHERE end_offset > "offset"
    GROUP BY topic, partition, "offset"
)
SELECT batch_id, count(*) AS row_count, count(DISTINCT topic) AS topics,
    coalesce(sum(size), 0)::BIGINT AS bytes
FROM placed
GROUP BY batch_id
