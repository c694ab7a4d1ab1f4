-- The transactions of the 90 days ending on the business date.
SELECT * FROM transaction_history WHERE transaction_date >= '2025-06-25' AND transaction_date < '2025-09-23'
