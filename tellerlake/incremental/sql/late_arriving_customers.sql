-- The customers with events before which no version of theirs starts.
-- uses: keyed_transactions, dim_customer
WITH happenings AS (
    SELECT customer_id, moment, true AS is_transaction FROM keyed_transactions
    UNION ALL
    SELECT customer_id, interaction_date, false FROM crm_interactions
),
uncovered AS (
    SELECT *, (SELECT min(valid_from) FROM dim_customer WHERE customer_id = happenings.customer_id) AS first_version
    FROM happenings
    WHERE customer_id IS NOT NULL AND moment IS NOT NULL
        AND NOT EXISTS (FROM dim_customer WHERE customer_id = happenings.customer_id AND valid_from <= moment)
)
SELECT
    customer_id,
    if(first_version IS NULL, 'unknown', 'early') AS kind,
    count(*) FILTER (is_transaction) AS uncovered_transactions,
    count(*) FILTER (NOT is_transaction) AS uncovered_interactions,
    min(moment) AS valid_from,
    first_version AS valid_to
FROM uncovered
GROUP BY ALL
