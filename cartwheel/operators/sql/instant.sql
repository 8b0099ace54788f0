-- The instant that the column "timestamp" names, in a session whose time zone is UTC.
CASE
    WHEN regexp_full_match("timestamp", '\d{4}(-\d\d){0,2}') THEN ${written_date}::TIMESTAMPTZ
    WHEN regexp_full_match(
        "timestamp", '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){1,2}(\.\d+)?(Z|[+-]\d\d:\d\d)?'
    ) THEN TRY_CAST("timestamp" AS TIMESTAMPTZ)
END
