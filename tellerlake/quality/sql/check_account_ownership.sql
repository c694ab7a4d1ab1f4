-- The use of accounts by customers who were never listed among their holders.
-- uses: keyed_transactions
WITH accounts AS (
    SELECT product_id, list(customer_id) AS holders
    FROM (
        SELECT product_id, customer_id FROM product_enrollments
        UNION
        SELECT product_id, customer_id FROM enrollment_extracts
    )
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    product_id, customer_id, count(*) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS txn_amount,
    max(transaction_date) AS last_ts, len(holders) AS holder_count
FROM keyed_transactions
JOIN accounts USING (product_id)
WHERE customer_id IS NOT NULL AND NOT list_contains(holders, customer_id)
GROUP BY ALL
