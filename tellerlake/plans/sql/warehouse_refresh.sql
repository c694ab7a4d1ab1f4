-- The size of every model after a refresh.
-- uses: stg_customer, stg_transaction_history, dim_interactions, fact_transactions, fact_interactions, customer_360
SELECT 'stg_customer' AS model, 'staging' AS layer, count(*) AS row_count FROM stg_customer
UNION ALL SELECT 'stg_crm_interactions', 'staging', count(*) FROM stg_crm_interactions
UNION ALL SELECT 'stg_product_enrollments', 'staging', count(*) FROM stg_product_enrollments
UNION ALL SELECT 'stg_transaction_history', 'staging', count(*) FROM stg_transaction_history
UNION ALL SELECT 'snp_customer', 'snapshot', count(*) FROM snp_customer
UNION ALL SELECT 'snp_product_enrollments', 'snapshot', count(*) FROM snp_product_enrollments
UNION ALL SELECT 'dim_customer', 'silver', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', 'silver', count(*) FROM dim_product
UNION ALL SELECT 'dim_interactions', 'silver', count(*) FROM dim_interactions
UNION ALL SELECT 'dim_date', 'silver', count(*) FROM dim_date
UNION ALL SELECT 'dim_time', 'silver', count(*) FROM dim_time
UNION ALL SELECT 'fact_transactions', 'silver', count(*) FROM fact_transactions
UNION ALL SELECT 'fact_interactions', 'silver', count(*) FROM fact_interactions
UNION ALL SELECT 'fact_product_enrollments', 'silver', count(*) FROM fact_product_enrollments
UNION ALL SELECT 'customer_360', 'gold', count(*) FROM customer_360
