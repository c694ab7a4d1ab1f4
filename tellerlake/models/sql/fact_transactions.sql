-- Every ledger row, with the keys that its day and second have in their dimensions.
-- uses: keyed_transactions, dim_date, dim_time
SELECT
    transaction_pk,
    (SELECT date_pk FROM dim_date WHERE date = ledger.day) AS transaction_date_pk,
    (SELECT time_pk FROM dim_time WHERE time_label = strftime(moment, '%H:%M:%S')) AS transaction_time_pk,
    transaction_id, customer_id, product_id, transaction_amount, closing_balance,
    moment AS transaction_ts
FROM keyed_transactions AS ledger
