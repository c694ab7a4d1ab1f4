-- Each account's last ledger row with a balance on each day that has one.
SELECT DISTINCT ON (product_id, day) product_id, transaction_date::DATE AS day, transaction_date, transaction_id,
    closing_balance
FROM transaction_history
WHERE COLUMNS(['product_id', 'transaction_date', 'closing_balance']) IS NOT NULL
ORDER BY transaction_date DESC, transaction_id DESC NULLS LAST, landed_at DESC, closing_balance DESC
