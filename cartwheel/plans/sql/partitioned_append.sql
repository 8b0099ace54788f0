SELECT topic, date, sum(row_count)::BIGINT AS row_count
FROM (FROM ${raw_table_bootstrap} UNION ALL FROM ${daily_topic_counts})
GROUP BY ALL
