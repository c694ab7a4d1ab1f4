-- Each feed row once for every column dated after the business date.
WITH dated (feed, column_name, record_id, customer_id, value_date) AS (
    SELECT 'customer_raw', 'date_of_birth', customer_id, customer_id, date_of_birth FROM customer_raw
    UNION ALL SELECT 'customer_raw', 'signup_date', customer_id, customer_id, signup_date FROM customer_raw
    UNION ALL
    SELECT 'product_enrollments', 'enrollment_date', product_id, customer_id, enrollment_date
    FROM product_enrollments
    UNION ALL
    SELECT 'crm_interactions', 'interaction_date', interaction_id, customer_id, interaction_date
    FROM crm_interactions
    UNION ALL
    SELECT 'transaction_history', 'transaction_date', transaction_id, customer_id, transaction_date::DATE
    FROM transaction_history
)
SELECT *, (value_date - DATE '2025-09-22')::INT AS days_ahead FROM dated WHERE days_ahead > 0
