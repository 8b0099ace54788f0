WITH events AS (
    SELECT *, date_trunc('week', min(date) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM silver_events
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM events GROUP BY ALL
)
SELECT cohort_week, ((date - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention,
    ${order_revenue} AS revenue
FROM events JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
