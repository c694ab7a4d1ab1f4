-- Rows and money by the first reason that keeps them out of the mart.
-- uses: keyed_transactions, dim_customer
WITH sorted AS (
    SELECT amount, CASE
        WHEN customer_id IS NULL THEN 'no_customer_id'
        WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'unknown_customer'
        WHEN day IS NULL THEN 'no_date'
        WHEN day > DATE '2025-09-22' THEN 'after_window'
        WHEN day < DATE '2025-06-25' THEN 'before_window'
        WHEN coalesce(amount, 0) = 0 THEN 'zero_amount'
        ELSE 'counted'
    END AS reason
    FROM keyed_transactions
)
SELECT bucket, count(reason) AS row_count, coalesce(sum(sorted.amount), 0)::DECIMAL(28, 2) AS amount
FROM unnest([
    'no_customer_id', 'unknown_customer', 'no_date', 'after_window', 'before_window', 'zero_amount', 'counted'
]) AS buckets (bucket)
LEFT JOIN sorted ON reason = bucket
GROUP BY bucket
