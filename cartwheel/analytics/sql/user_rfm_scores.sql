WITH buyers AS (
    SELECT user_id, ((SELECT max(date) FROM silver_events) - max(date))::INT AS recency_days,
        count(DISTINCT date) AS frequency, ${order_revenue} AS monetary
    FROM silver_events
    WHERE event_type = 'item_ordered'
    GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
