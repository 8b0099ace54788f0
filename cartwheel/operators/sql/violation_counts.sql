SELECT topic, rule, count(*) AS row_count
FROM (SELECT topic, unnest(string_split(violations, ',')) AS rule FROM ${validate_events})
WHERE rule <> ''
GROUP BY ALL
