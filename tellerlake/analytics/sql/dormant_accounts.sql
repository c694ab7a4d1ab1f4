-- The holders of accounts without a movement in a year.
-- uses: keyed_transactions, window_events
WITH held AS (
    SELECT product_id, customer_id, min(enrollment_date) AS enrolled
    FROM product_enrollments
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
),
used AS (
    SELECT product_id, max(day) AS last_used
    FROM keyed_transactions
    WHERE amount <> 0 AND day <= DATE '2025-09-22'
    GROUP BY ALL
)
SELECT
    product_id, customer_id,
    coalesce(last_used, enrolled) AS idle_since,
    (DATE '2025-09-22' - idle_since)::INT AS idle_days,
    last_used IS NULL AS never_used,
    customer_id IN (SELECT customer_id FROM window_events) AS holder_active
FROM held NATURAL LEFT JOIN used
WHERE idle_days >= 365
