-- The failures of each declared staging test, counted over the models' values as text.
-- uses: stg_customer, stg_crm_interactions, stg_product_enrollments, stg_transaction_history
WITH declared (model, test, columns) AS (
    VALUES
        ('stg_customer', 'not_null', ['customer_id']),
        ('stg_customer', 'unique', ['customer_id']),
        ('stg_customer', 'accepted_values', ['gender']),
        ('stg_customer', 'mobile_format', ['mobile']),
        ('stg_crm_interactions', 'not_null', ['interaction_pk', 'interaction_id', 'customer_id', 'interaction_date']),
        ('stg_crm_interactions', 'unique', ['interaction_pk']),
        ('stg_crm_interactions', 'accepted_values', ['interaction_type']),
        ('stg_product_enrollments', 'not_null', ['enrollment_pk', 'product_id', 'customer_id', 'enrollment_date']),
        ('stg_product_enrollments', 'unique', ['enrollment_pk']),
        ('stg_transaction_history', 'not_null', [
            'transaction_pk', 'transaction_id', 'customer_id', 'product_id', 'transaction_ts'
        ]),
        ('stg_transaction_history', 'unique', ['transaction_pk'])
),
tests AS (
    SELECT model, unnest(columns) AS column_name, test FROM declared
),
records AS (
    SELECT 'stg_customer' AS model, to_json(stg_customer) AS record FROM stg_customer
    UNION ALL SELECT 'stg_crm_interactions', to_json(stg_crm_interactions) FROM stg_crm_interactions
    UNION ALL SELECT 'stg_product_enrollments', to_json(stg_product_enrollments) FROM stg_product_enrollments
    UNION ALL SELECT 'stg_transaction_history', to_json(stg_transaction_history) FROM stg_transaction_history
),
tallies AS (
    SELECT tests.*, record ->> column_name AS value, count(record) AS times
    FROM tests NATURAL LEFT JOIN records
    GROUP BY ALL
)
SELECT model, column_name, test, coalesce(sum(CASE
    WHEN test = 'not_null' AND value IS NULL THEN times
    WHEN test = 'unique' AND value IS NOT NULL AND times > 1 THEN 1
    WHEN column_name = 'gender' AND value NOT IN ('male', 'female') THEN 1
    WHEN column_name = 'interaction_type' AND value NOT IN ('call', 'email', 'chat') THEN 1
    WHEN test = 'mobile_format' AND value[1] <> '0' THEN times
END), 0)::BIGINT AS failures, failures = 0 AS passed
FROM tallies
GROUP BY model, column_name, test
