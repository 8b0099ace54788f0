WITH arrived AS (
    SELECT * FROM ${flat_raw} WHERE date IN (SELECT date FROM silver_events)
), late AS ${staged_rows},
changed AS (
    FROM late EXCEPT FROM silver_events
)
SELECT *, 'inserted' AS action FROM changed ANTI JOIN silver_events USING (event_id, date)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN silver_events USING (event_id, date)
UNION ALL
SELECT *, 'unchanged' FROM silver_events ANTI JOIN changed USING (event_id, date)
