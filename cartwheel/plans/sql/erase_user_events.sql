SELECT layer, date,
    count(*) FILTER (user_id IN (77, 1003, 1012)) AS erased,
    count(*) - erased AS remaining
FROM (
    SELECT 'raw' AS layer, date, payload.user_id FROM raw_events
    UNION ALL
    SELECT 'silver', date, user_id FROM silver_events
)
GROUP BY layer, date
