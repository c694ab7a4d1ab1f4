-- The winning delivery of each transaction.
-- uses: keyed_transactions
SELECT DISTINCT ON (transaction_pk)
    transaction_pk, transaction_id, moment AS transaction_ts, customer_id, product_id, transaction_amount,
    closing_balance, status,
    min(landed_at) OVER (PARTITION BY transaction_pk) AS first_landed_at, landed_at
FROM keyed_transactions
WHERE transaction_id IS NOT NULL AND moment IS NOT NULL
ORDER BY landed_at DESC, status DESC, transaction_amount DESC, closing_balance DESC, customer_id DESC, product_id DESC
