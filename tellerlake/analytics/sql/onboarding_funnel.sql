-- The day on which each new customer reached each stage, summed by cohort.
-- uses: activity_events
WITH openings AS (
    SELECT customer_id, min(enrollment_date) AS day FROM product_enrollments
    WHERE product_id IS NOT NULL
    GROUP BY customer_id, product_id
    HAVING day <= DATE '2025-09-22'
),
members AS (
    SELECT customer_id AS member, min(signup_date) AS signed_up FROM customer_raw
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING signed_up BETWEEN DATE '2024-01-01' AND DATE '2025-09-22'
),
with_account AS (
    SELECT *, (SELECT min(day) FROM openings WHERE customer_id = member AND day >= signed_up) AS enrolled FROM members
),
with_transaction AS (
    SELECT *, (
        SELECT min(day) FROM activity_events
        WHERE customer_id = member AND NOT is_contact AND day BETWEEN enrolled AND DATE '2025-09-22'
    ) AS transacted
    FROM with_account
),
reached AS (
    SELECT *, (SELECT min(day) FROM openings WHERE customer_id = member AND day > transacted) AS expanded
    FROM with_transaction
),
waits AS (
    SELECT
        date_trunc('month', signed_up)::DATE AS cohort_month,
        unnest(['signed_up', 'enrolled', 'transacted', 'expanded']) AS stage,
        unnest([signed_up, enrolled, transacted, expanded]) - signed_up AS days
    FROM reached
)
SELECT cohort_month, stage, count(days) AS customers, count(days) / count(*) AS conversion, median(days) AS median_days
FROM waits
GROUP BY ALL
