-- Every transaction's day and time of day.
SELECT
    transaction_id, transaction_date,
    transaction_date::DATE AS event_date, strftime(transaction_date, '%H:%M:%S') AS event_time
FROM transaction_history
