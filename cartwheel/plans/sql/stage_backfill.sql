SELECT date,
    count(*) AS raw_rows,
    count(*) FILTER (NOT is_valid) AS quarantined,
    count(*) FILTER (is_valid) - count(DISTINCT event_id) FILTER (is_valid) AS duplicates,
    count(DISTINCT event_id) FILTER (is_valid) AS staged
FROM (SELECT *, violations = '' AND date IS NOT NULL AS is_valid FROM ${validate_events})
GROUP BY date
