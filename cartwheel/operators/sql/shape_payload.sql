SELECT * REPLACE (
    CASE WHEN event_type = 'item_ordered' THEN quantity END AS quantity,
    CASE WHEN event_type = 'item_rated' THEN rating END AS rating,
    CASE WHEN event_type = 'item_reported' THEN reason END AS reason
)
FROM ${build_envelope}
