-- The keyed enrollment file of every run up to today's.
WITH received AS (
    SELECT * FROM enrollment_extracts WHERE extract_ts < TIMESTAMP '2025-09-22 23:00'
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-09-22 23:00' AS extract_ts FROM product_enrollments
)
SELECT
    md5(array_to_string([
        coalesce(part, '_dbt_utils_surrogate_key_null_')
        FOR part IN [product_id::TEXT, customer_id::TEXT, product_type]
    ], '-')) AS enrollment_pk,
    product_id,
    customer_id,
    trim(product_type, ' ') AS product_type,
    enrollment_date,
    limit_amount AS credit_limit,
    extract_ts
FROM received
