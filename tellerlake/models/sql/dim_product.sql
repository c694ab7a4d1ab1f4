-- Every enrollment version, flagged if current.
-- uses: snp_product_enrollments
SELECT * EXCLUDE (customer_id, enrollment_date, credit_limit), valid_to IS NULL AS is_current
FROM snp_product_enrollments
