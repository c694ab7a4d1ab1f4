-- The fact rows whose customer or account is in no version of its dimension.
-- uses: dim_customer, dim_product, fact_product_enrollments
WITH orphans (model, column_name, record_id, missing_id) AS (
    SELECT 'fact_transactions', 'customer_id', transaction_id, customer_id
    FROM transaction_history ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'fact_transactions', 'product_id', transaction_id, product_id
    FROM transaction_history ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'fact_interactions', 'customer_id', interaction_id, customer_id
    FROM crm_interactions ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'fact_product_enrollments', 'customer_id', product_id, customer_id
    FROM fact_product_enrollments ANTI JOIN dim_customer USING (customer_id)
)
SELECT * FROM orphans WHERE missing_id IS NOT NULL
