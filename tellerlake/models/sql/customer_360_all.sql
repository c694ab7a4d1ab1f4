-- The profile of every current customer.
-- uses: dim_customer, window_events, transaction_activity, interaction_activity, lifetime_value, product_holdings
SELECT
    customer_id, first_name, last_name, email, mobile, gender, date_of_birth, signup_date,
    customer_id IN (SELECT customer_id FROM window_events) AS is_active90,
    last_transaction_date,
    last_interaction_date,
    coalesce(txn_count_90d, 0) AS txn_count_90d,
    coalesce(txn_amount_90d, 0) AS txn_amount_90d,
    coalesce(total_txn_value_lifetime, 0) AS total_txn_value_lifetime,
    coalesce(products_held_count, 0) AS products_held_count,
    product_types_held,
    coalesce(total_credit_limit_current, 0) AS total_credit_limit_current,
    TIMESTAMP '2025-09-22 23:00' AS built_at
FROM dim_customer
NATURAL LEFT JOIN transaction_activity
NATURAL LEFT JOIN interaction_activity
NATURAL LEFT JOIN lifetime_value
NATURAL LEFT JOIN product_holdings
WHERE is_current
