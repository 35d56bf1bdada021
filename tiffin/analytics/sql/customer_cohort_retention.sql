WITH orders AS (
    SELECT *, date_trunc('month', min(date) OVER (PARTITION BY user_key))::DATE AS cohort_month
    FROM closed_orders WHERE user_key IS NOT NULL
)
SELECT *, active_users / cohort_users AS retention
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, date)::INTEGER AS months_since,
           count(DISTINCT user_key) AS active_users, count(*) AS orders_count,
           coalesce(sum(cost), 0)::DECIMAL(24, 2) AS revenue
    FROM orders GROUP BY 1, 2
)
JOIN (SELECT cohort_month, count(DISTINCT user_key) AS cohort_users FROM orders GROUP BY 1) USING (cohort_month)
