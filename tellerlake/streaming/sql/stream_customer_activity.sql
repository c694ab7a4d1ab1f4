-- The mart's activity and value columns for every customer in either event feed.
-- uses: window_events, transaction_activity, interaction_activity, lifetime_value
SELECT
    customer_id,
    customer_id IN (SELECT customer_id FROM window_events) AS is_active90,
    coalesce(txn_count_90d, 0) AS txn_count_90d,
    coalesce(txn_amount_90d, 0) AS txn_amount_90d,
    last_transaction_date,
    coalesce(interactions_90d, 0) AS interactions_90d,
    last_interaction_date,
    coalesce(total_txn_value_lifetime, 0) AS total_txn_value_lifetime
FROM (SELECT customer_id FROM transaction_history UNION SELECT customer_id FROM crm_interactions)
NATURAL LEFT JOIN transaction_activity
NATURAL LEFT JOIN interaction_activity
NATURAL LEFT JOIN lifetime_value
WHERE customer_id IS NOT NULL
