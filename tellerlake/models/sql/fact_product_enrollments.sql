-- Every enrollment with each version of its account that was valid when its day began.
-- uses: stg_product_enrollments, dim_product, dim_date
SELECT
    (SELECT date_pk FROM dim_date WHERE date = enrollment_date) AS enrollment_date_pk,
    version.enrollment_pk AS product_enrollment_pk,
    enrollment.product_id, customer_id,
    credit_limit::DECIMAL(18, 2) AS credit_limit
FROM stg_product_enrollments AS enrollment
LEFT JOIN dim_product AS version
    ON version.product_id = enrollment.product_id
    AND valid_from <= enrollment_date AND enrollment_date < coalesce(valid_to, 'infinity')
