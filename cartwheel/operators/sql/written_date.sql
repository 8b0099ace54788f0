-- The calendar day at the start of the column "timestamp".
TRY_CAST(regexp_extract("timestamp" || '-01-01', '^(\d{4}-\d\d-\d\d)(\D|$)', 1) AS DATE)
