-- Every ledger row with its key, day and time of day.
-- uses: keyed_transactions
SELECT
    transaction_pk, transaction_id, customer_id, product_id, transaction_amount, closing_balance,
    transaction_date AS transaction_ts,
    day AS transaction_date,
    strftime(moment, '%H:%M:%S') AS transaction_time
FROM keyed_transactions
