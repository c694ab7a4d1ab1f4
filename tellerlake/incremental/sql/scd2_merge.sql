-- The inherited history after today's file, with what happened to each row.
-- uses: stg_customer
WITH agreed AS (
    SELECT * FROM (SELECT DISTINCT * FROM stg_customer WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
),
on_file AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (valid_from, valid_to) FROM legacy_customer_history WHERE valid_to IS NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
),
changed AS (
    SELECT * FROM agreed EXCEPT SELECT * FROM on_file
),
assessed AS (
    SELECT *, valid_to IS NULL AND customer_id IN (SELECT customer_id FROM changed) AS closes
    FROM legacy_customer_history
)
SELECT
    * EXCLUDE (closes) REPLACE (if(closes, TIMESTAMP '2025-09-22 23:00', valid_to) AS valid_to),
    if(closes, 'closed', 'kept') AS action
FROM assessed
UNION ALL
SELECT *, TIMESTAMP '2025-09-22 23:00', NULL, 'inserted' FROM changed
