-- Each customer's days with failures, and their contacts on that day and the next two.
-- uses: keyed_transactions
WITH failures AS (
    SELECT customer_id, day AS failure_date, count(*) AS failed_count
    FROM keyed_transactions
    WHERE state = 'failed' AND customer_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT failures.*, count(interaction_date) AS contacts, min(interaction_date) AS first_contact_date
FROM failures
LEFT JOIN crm_interactions AS contact
    ON contact.customer_id = failures.customer_id AND interaction_date BETWEEN failure_date AND failure_date + 2
GROUP BY ALL
