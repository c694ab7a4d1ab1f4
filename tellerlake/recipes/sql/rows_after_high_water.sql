-- The transactions that landed after the last month end.
SELECT * FROM transaction_history WHERE landed_at >= TIMESTAMP '2025-09-01'
