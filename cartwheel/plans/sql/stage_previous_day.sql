WITH arrived AS ${extract_previous_day}
SELECT * FROM ${staged_rows}
