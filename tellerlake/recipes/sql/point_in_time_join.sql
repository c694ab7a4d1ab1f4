-- Every enrollment with the latest version of its holder that had started by then. Customer versions leave no gaps.
-- uses: dim_customer
SELECT enrollment.*, valid_from AS customer_valid_from, email
FROM product_enrollments AS enrollment
ASOF LEFT JOIN dim_customer ON dim_customer.customer_id = enrollment.customer_id AND enrollment_date >= valid_from
