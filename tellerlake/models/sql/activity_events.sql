-- Non-zero transactions and all contacts, where they name a customer.
SELECT
    customer_id, transaction_date::DATE AS day, transaction_amount::DECIMAL(18, 2) AS amount, false AS is_contact,
    landed_at
FROM transaction_history
WHERE customer_id IS NOT NULL AND transaction_amount <> 0
UNION ALL
SELECT customer_id, interaction_date, NULL, true, landed_at FROM crm_interactions WHERE customer_id IS NOT NULL
