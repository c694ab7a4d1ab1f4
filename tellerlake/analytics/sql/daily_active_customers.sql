-- For each day, every customer's activity on it and in the 90 days before it.
-- uses: activity_events
WITH days AS (
    SELECT range::DATE AS as_of FROM range(DATE '2024-01-01', DATE '2025-09-23', INTERVAL 1 DAY)
),
seen AS (
    SELECT as_of, customer_id, min(as_of - day) AS least_age, bool_or(day < as_of) AS active_yesterday
    FROM days JOIN (SELECT DISTINCT customer_id, day FROM activity_events) ON day BETWEEN as_of - 90 AND as_of
    GROUP BY ALL
)
SELECT
    as_of,
    count(*) FILTER (least_age < 1) AS active_1d,
    count(*) FILTER (least_age < 30) AS active_30d,
    count(*) FILTER (least_age < 90) AS active_90d,
    count(*) FILTER (NOT active_yesterday) AS gained,
    count(*) FILTER (least_age = 90) AS lapsed
FROM days NATURAL LEFT JOIN seen
GROUP BY ALL
