-- Every delivery's place among those with its id.
SELECT
    transaction_id, landed_at, status,
    row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, status NULLS FIRST) AS delivery_no
FROM transaction_history
