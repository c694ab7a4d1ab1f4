-- Each customer's transactions in the activity window.
-- uses: window_events
SELECT customer_id, count(*) AS txn_count_90d, sum(amount)::DOUBLE AS txn_amount_90d, max(day) AS last_transaction_date
FROM window_events
WHERE NOT is_contact
GROUP BY ALL
