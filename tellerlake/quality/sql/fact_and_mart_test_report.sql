-- The failures of each declared fact and mart test, counted over the models' values as text.
-- uses: fact_transactions, fact_interactions, fact_product_enrollments, customer_360
WITH declared (model, test, columns) AS (
    VALUES
        ('fact_transactions', 'not_null', [
            'transaction_pk', 'transaction_id', 'transaction_date_pk', 'transaction_time_pk', 'customer_id',
            'product_id'
        ]),
        ('fact_transactions', 'relationships', [
            'transaction_date_pk', 'transaction_time_pk', 'customer_id', 'product_id'
        ]),
        ('fact_transactions', 'unique', ['transaction_pk']),
        ('fact_interactions', 'not_null', ['interaction_pk', 'interaction_date_pk', 'customer_id']),
        ('fact_interactions', 'relationships', ['interaction_date_pk', 'customer_id']),
        ('fact_interactions', 'unique', ['interaction_pk']),
        ('fact_interactions', 'accepted_values', ['interaction_type']),
        ('fact_product_enrollments', 'relationships', ['customer_id', 'enrollment_date_pk', 'product_enrollment_pk']),
        ('customer_360', 'not_null', ['customer_id']),
        ('customer_360', 'unique', ['customer_id']),
        ('customer_360', 'accepted_values', ['is_active90'])
),
tests AS (
    SELECT model, unnest(columns) AS column_name, test FROM declared
),
records AS (
    SELECT 'fact_transactions' AS model, to_json(fact_transactions) AS record FROM fact_transactions
    UNION ALL SELECT 'fact_interactions', to_json(fact_interactions) FROM fact_interactions
    UNION ALL SELECT 'fact_product_enrollments', to_json(fact_product_enrollments) FROM fact_product_enrollments
    UNION ALL SELECT 'customer_360', to_json(customer_360) FROM customer_360
),
parents (column_name, value) AS (
    SELECT unnest(['transaction_date_pk', 'interaction_date_pk', 'enrollment_date_pk']), date_pk::TEXT FROM dim_date
    UNION SELECT 'transaction_time_pk', time_pk FROM dim_time
    UNION SELECT 'customer_id', customer_id::TEXT FROM dim_customer
    UNION SELECT 'product_id', product_id::TEXT FROM dim_product
    UNION SELECT 'product_enrollment_pk', enrollment_pk FROM dim_product
),
tallies AS (
    SELECT tests.*, record ->> column_name AS value, count(record) AS times
    FROM tests NATURAL LEFT JOIN records
    GROUP BY ALL
)
SELECT model, column_name, test, coalesce(sum(CASE
    WHEN test = 'not_null' AND value IS NULL THEN times
    WHEN test = 'unique' AND value IS NOT NULL AND times > 1 THEN 1
    WHEN test = 'relationships' AND value IS NOT NULL AND parents.value IS NULL THEN times
    WHEN column_name = 'interaction_type' AND value NOT IN ('call', 'email', 'chat') THEN 1
    WHEN column_name = 'is_active90' AND value <> 'true' THEN 1
END), 0)::BIGINT AS failures, failures = 0 AS passed
FROM tallies
LEFT JOIN parents USING (column_name, value)
GROUP BY model, column_name, test
