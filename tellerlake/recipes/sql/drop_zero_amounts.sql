-- The credits and the debits.
SELECT * FROM transaction_history WHERE transaction_amount > 0 OR transaction_amount < 0
