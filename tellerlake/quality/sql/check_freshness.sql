-- The age and grade of each feed's newest row that isn't in the future.
WITH newest (feed, newest_ts) AS (
    SELECT 'customer_raw', max(signup_date)::TIMESTAMP FROM customer_raw WHERE signup_date <= DATE '2025-09-22'
    UNION ALL
    SELECT 'product_enrollments', max(enrollment_date)
    FROM product_enrollments
    WHERE enrollment_date <= DATE '2025-09-22'
    UNION ALL
    SELECT 'transaction_history', max(landed_at)
    FROM transaction_history
    WHERE landed_at <= '2025-09-22 23:00'
    UNION ALL SELECT 'crm_interactions', max(landed_at) FROM crm_interactions WHERE landed_at <= '2025-09-22 23:00'
)
SELECT
    *,
    date_sub('second', newest_ts, TIMESTAMP '2025-09-22 23:00') AS age_seconds,
    CASE
        WHEN age_seconds IS NULL OR age_seconds > 172800 THEN 'error'
        WHEN age_seconds > 43200 THEN 'warn'
        ELSE 'pass'
    END AS grade
FROM newest
