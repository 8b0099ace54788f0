SELECT event_id, date, item_id,
    CASE found_in WHEN 'reason' THEN reason WHEN 'category' THEN category END AS reason_code,
    found_in,
    CASE WHEN found_in <> 'reason' THEN reason END AS comment,
    CASE WHEN category NOT IN ${report_reasons} THEN category END AS item_category
FROM (
    SELECT *,
        CASE
            WHEN reason IN ${report_reasons} THEN 'reason'
            WHEN category IN ${report_reasons} THEN 'category'
            ELSE 'none'
        END AS found_in
    FROM ${flat_raw}
    WHERE event_type = 'item_reported'
)
