SELECT topic, date, row_count AS rows_before,
    CASE WHEN date < DATE '2025-03-07' THEN 0 ELSE row_count END AS rows_after
FROM ${raw_table_bootstrap}
