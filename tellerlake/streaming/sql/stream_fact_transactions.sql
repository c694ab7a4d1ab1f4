-- One fact row per distinct delivery.
-- uses: keyed_transactions, dim_date, dim_time
SELECT
    transaction_pk,
    (SELECT date_pk FROM dim_date WHERE date = delivery.day) AS transaction_date_pk,
    (SELECT time_pk FROM dim_time WHERE time_label = strftime(moment, '%H:%M:%S')) AS transaction_time_pk,
    transaction_id, customer_id, product_id, transaction_amount, closing_balance, moment AS transaction_ts, status
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM keyed_transactions) AS delivery
