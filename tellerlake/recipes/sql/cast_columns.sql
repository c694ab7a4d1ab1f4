-- Three enrollment columns in other types.
SELECT
    product_id::TEXT AS product_id,
    enrollment_date::TIMESTAMP AS enrollment_date,
    limit_amount::DECIMAL(18, 2) AS credit_limit
FROM product_enrollments
