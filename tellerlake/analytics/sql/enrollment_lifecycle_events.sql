-- At each bound of an enrollment, the version that ends there and the one that starts there.
-- uses: snp_product_enrollments
WITH bounds AS (
    SELECT *, valid_from AS event_ts, true AS starts FROM snp_product_enrollments
    UNION ALL
    SELECT *, valid_to, false FROM snp_product_enrollments WHERE valid_to IS NOT NULL
)
SELECT
    enrollment_pk, event_ts,
    CASE
        WHEN count(*) = 2 THEN 'limit_changed'
        WHEN NOT bool_or(starts) THEN 'closed'
        WHEN event_ts = min(event_ts) OVER (PARTITION BY enrollment_pk) THEN 'opened'
        ELSE 'reopened'
    END AS event,
    product_id, customer_id, product_type,
    (max(credit_limit) FILTER (NOT starts))::DECIMAL(18, 2) AS old_limit,
    (max(credit_limit) FILTER (starts))::DECIMAL(18, 2) AS new_limit
FROM bounds
GROUP BY enrollment_pk, event_ts, product_id, customer_id, product_type
