-- Each account's balance on the business date.
-- uses: daily_closing_entries
SELECT DISTINCT ON (product_id) product_id, closing_balance AS balance, transaction_date AS balance_ts, transaction_id
FROM daily_closing_entries
WHERE day <= DATE '2025-09-22'
ORDER BY day DESC
