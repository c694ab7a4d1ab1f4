-- The starts and ends of versions, counted per run.
-- uses: snp_customer, enrollment_lifecycle_events
WITH happenings (snapshot, run_ts, event) AS (
    SELECT
        'snp_customer', valid_from,
        if(valid_from = min(valid_from) OVER (PARTITION BY customer_id), 'opened', 'changed')
    FROM snp_customer
    UNION ALL
    SELECT 'snp_product_enrollments', event_ts, event FROM enrollment_lifecycle_events
)
SELECT
    snapshot, run_ts,
    count(*) FILTER (event = 'opened') AS opened,
    count(*) FILTER (event IN ('changed', 'limit_changed')) AS changed,
    count(*) FILTER (event = 'closed') AS closed,
    count(*) FILTER (event = 'reopened') AS reopened
FROM happenings
GROUP BY ALL
