-- Each customer's activity in each trailing window.
-- uses: activity_events
SELECT
    customer_id, window_days,
    count(amount) AS txn_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS txn_amount,
    max(day) FILTER (NOT is_contact) AS last_transaction_date,
    count(*) FILTER (is_contact) AS interaction_count,
    max(day) FILTER (is_contact) AS last_interaction_date
FROM activity_events
JOIN unnest([7, 30, 90, 365]) AS lengths (window_days) ON DATE '2025-09-22' - day BETWEEN 0 AND window_days - 1
GROUP BY ALL
