-- The three stores, without the personal values of those who have not been seen for a year.
-- uses: snp_customer
WITH stored AS (
    SELECT 'snp_customer' AS store, * FROM snp_customer
    UNION ALL BY NAME
    SELECT 'legacy_customer_history' AS store, * FROM legacy_customer_history
    UNION ALL BY NAME
    SELECT 'customer_extracts' AS store, * RENAME (extract_ts AS valid_from) FROM customer_extracts
),
present AS (
    SELECT customer_id FROM customer_raw
    UNION SELECT customer_id FROM product_enrollments
    UNION SELECT customer_id FROM transaction_history WHERE transaction_date >= DATE '2024-09-23'
    UNION SELECT customer_id FROM crm_interactions WHERE interaction_date >= DATE '2024-09-23'
),
marked AS (
    SELECT *, customer_id IS NOT NULL AND NOT EXISTS (FROM present WHERE present.customer_id = stored.customer_id) AS erased
    FROM stored
)
SELECT
    store, customer_id,
    if(erased, NULL, COLUMNS(['first_name', 'last_name', 'email', 'mobile', 'gender', 'date_of_birth'])),
    signup_date, valid_from, valid_to, erased
FROM marked
