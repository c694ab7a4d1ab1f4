-- Each customer's total over settled transactions, in whole units.
-- uses: keyed_transactions
SELECT customer_id, count(*) AS settled_count, round(coalesce(sum(amount), 0))::DOUBLE AS total_txn_value_lifetime
FROM keyed_transactions
WHERE customer_id IS NOT NULL AND state = 'settled'
GROUP BY ALL
