WITH marks AS (
    SELECT topic, partition,
        arg_max(end_offset, batch_id) FILTER (committed) AS resume_offset,
        max(end_offset) FILTER (NOT committed) AS attempted
    FROM checkpoint_offsets
    GROUP BY ALL
), records AS (
    SELECT *, coalesce("offset" >= resume_offset, true) AS is_due
    FROM topic_log LEFT JOIN marks USING (topic, partition)
    WHERE starts_with(topic, 'item_')
)
SELECT topic, partition, resume_offset,
    count(*) FILTER (is_due) AS ingested,
    count(*) FILTER (is_due AND "offset" < attempted) AS redelivered,
    coalesce(max("offset") FILTER (is_due) + 1, resume_offset) AS next_offset
FROM records
GROUP BY topic, partition, resume_offset
