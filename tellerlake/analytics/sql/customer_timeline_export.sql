-- Each customer's twenty latest events.
WITH happenings (customer_id, kind, record_id, event_ts, amount, detail) AS (
    SELECT customer_id, 'transaction', transaction_id, transaction_date, transaction_amount, lower(trim(status, ' '))
    FROM transaction_history
    UNION ALL
    SELECT customer_id, 'interaction', interaction_id, interaction_date, NULL, lower(trim(interaction_type, ' '))
    FROM crm_interactions
    UNION ALL
    SELECT customer_id, 'enrollment', product_id, enrollment_date, limit_amount, lower(trim(product_type, ' '))
    FROM product_enrollments
)
SELECT customer_id, row_number() OVER newest_first::INT AS position, * EXCLUDE (customer_id)
FROM happenings
WHERE customer_id IS NOT NULL AND event_ts < TIMESTAMP '2025-09-23'
WINDOW newest_first AS (
    PARTITION BY customer_id ORDER BY event_ts DESC, kind, record_id NULLS FIRST, amount NULLS FIRST, detail NULLS FIRST
)
QUALIFY position <= 20
