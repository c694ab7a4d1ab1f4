-- Each customer's total over all transactions, in whole units.
-- uses: keyed_transactions
SELECT customer_id, round(coalesce(sum(amount), 0))::DOUBLE AS total_txn_value_lifetime
FROM keyed_transactions
WHERE customer_id IS NOT NULL
GROUP BY ALL
