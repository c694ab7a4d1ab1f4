-- Every customer's numbers of transactions and contacts.
SELECT DISTINCT
    customer_id,
    (SELECT count(*) FROM transaction_history WHERE customer_id = listed.customer_id) AS transactions,
    (SELECT count(*) FROM crm_interactions WHERE customer_id = listed.customer_id) AS interactions
FROM customer_raw AS listed
WHERE customer_id IS NOT NULL
