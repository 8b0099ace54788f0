WITH items AS (
    SELECT item_id, ${order_revenue} AS revenue FROM silver_events GROUP BY ALL HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS so_far,
        sum(revenue) OVER () AS total
    FROM items
    WINDOW best_first AS (ORDER BY revenue DESC, item_id)
)
SELECT item_id, position, revenue, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
        WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM ranked
