-- Each transaction's first pending delivery beside its first settled one.
WITH firsts AS (
    SELECT DISTINCT ON (transaction_id, transaction_ts, state)
        transaction_id, date_trunc('second', transaction_date) AS transaction_ts, lower(trim(status, ' ')) AS state,
        customer_id, product_id, landed_at, transaction_amount::DECIMAL(18, 2) AS amount
    FROM transaction_history
    WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
    ORDER BY landed_at, transaction_amount DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST
)
SELECT
    transaction_id, transaction_ts, pending.customer_id, pending.product_id,
    pending.landed_at AS pending_at, pending.amount AS pending_amount,
    settled.landed_at AS settled_at, settled.amount AS settled_amount,
    settled.landed_at IS NOT NULL AS is_settled,
    greatest(coalesce(settled.landed_at::DATE, DATE '2025-09-22') - pending.landed_at::DATE, 0)::INT AS lag_days
FROM (FROM firsts WHERE state = 'pending') AS pending
LEFT JOIN (FROM firsts WHERE state = 'settled') AS settled USING (transaction_id, transaction_ts)
