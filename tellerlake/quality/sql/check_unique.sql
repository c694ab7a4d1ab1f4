-- The staging keys that occur more than once.
-- uses: stg_product_enrollments, keyed_transactions
WITH keys (model, column_name, key_value) AS (
    SELECT 'stg_customer', 'customer_id', customer_id::TEXT FROM customer_raw
    UNION ALL SELECT 'stg_product_enrollments', 'enrollment_pk', enrollment_pk FROM stg_product_enrollments
    UNION ALL SELECT 'stg_product_enrollments', 'product_id', product_id::TEXT FROM stg_product_enrollments
    UNION ALL SELECT 'stg_transaction_history', 'transaction_pk', transaction_pk FROM keyed_transactions
    UNION ALL SELECT 'stg_crm_interactions', 'interaction_id', interaction_id::TEXT FROM crm_interactions
)
SELECT *, count(*) AS row_count FROM keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING row_count > 1
