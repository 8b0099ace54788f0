-- The value of the orders in a group of silver rows.
coalesce(sum(price::DECIMAL(24, 2) * quantity) FILTER (event_type = 'item_ordered'), 0)
