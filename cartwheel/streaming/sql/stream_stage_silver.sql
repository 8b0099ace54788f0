WITH arrived AS ${stream_ingest_raw}
SELECT * FROM ${staged_rows}
