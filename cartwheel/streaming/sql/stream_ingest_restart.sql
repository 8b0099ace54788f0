SELECT run, topic, date, count(*) AS row_count
FROM (SELECT *, unnest([1, 2, 3]) AS run FROM ${item_records})
WHERE run > 1 OR broker_ts < TIMESTAMPTZ '2025-03-20 00:00:00+00'
GROUP BY ALL
