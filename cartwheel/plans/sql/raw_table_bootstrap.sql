SELECT nullif(topic, '') AS topic, date, count(*) AS row_count FROM raw_events GROUP BY 1, 2
