-- Whether each customer was active in each month since signing up, summed by cohort.
-- uses: activity_events
WITH members AS (
    SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month
    FROM customer_raw
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT range::DATE AS activity_month FROM range(DATE '2024-01-01', DATE '2025-10-01', INTERVAL 1 MONTH)
),
active AS (
    SELECT DISTINCT customer_id, date_trunc('month', day)::DATE AS activity_month, true AS was_active
    FROM activity_events
    WHERE day <= DATE '2025-09-22'
)
SELECT
    cohort_month, activity_month, date_diff('month', cohort_month, activity_month)::INT AS months_since,
    count(*) AS cohort_size, count(was_active) AS active_customers, count(was_active) / count(*) AS retention
FROM members
JOIN months ON activity_month >= cohort_month
LEFT JOIN active USING (customer_id, activity_month)
GROUP BY ALL
