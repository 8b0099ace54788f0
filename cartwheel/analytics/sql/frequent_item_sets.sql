WITH RECURSIVE contents AS ${basket_contents},
found AS (
    SELECT basket, [item_id] AS items FROM contents WHERE item_baskets >= 3
    UNION ALL
    SELECT basket, list_append(items, item_id)
    FROM found JOIN contents USING (basket)
    WHERE item_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item_id) >= 3
)
SELECT array_to_string(items, ',') AS item_set, len(items)::INT AS set_size, count(*) AS baskets,
    count(*) / (SELECT max(basket) FROM contents) AS support
FROM found
GROUP BY items
