-- The settled or pending transactions without an amount.
-- uses: keyed_transactions
SELECT transaction_id, customer_id, product_id, transaction_date AS transaction_ts, state AS status, transaction_amount
FROM keyed_transactions
WHERE state IN ('settled', 'pending') AND coalesce(amount, 0) = 0
