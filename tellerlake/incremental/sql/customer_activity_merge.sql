-- Full builds of the activity table for two business dates, compared.
-- uses: activity_events, window_events
WITH states AS (
    SELECT
        is_new, customer_id, count(amount) AS txn_count_90d, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS txn_amount_90d,
        count(*) FILTER (is_contact) AS interactions_90d, max(day) AS last_activity_date
    FROM (
        SELECT false AS is_new, * FROM activity_events
        WHERE DATE '2025-08-31' - day BETWEEN 0 AND 89 AND landed_at < TIMESTAMP '2025-09-01'
        UNION ALL
        SELECT true, * FROM window_events
    )
    GROUP BY ALL
),
changes AS (
    SELECT customer_id, CASE
        WHEN bool_and(is_new) THEN 'insert'
        WHEN NOT bool_or(is_new) THEN 'delete'
        WHEN count(DISTINCT (txn_count_90d, txn_amount_90d, interactions_90d, last_activity_date)) = 1 THEN 'unchanged'
        ELSE 'update'
    END AS change
    FROM states
    GROUP BY ALL
)
SELECT * FROM changes NATURAL LEFT JOIN (SELECT * EXCLUDE (is_new) FROM states WHERE is_new)
