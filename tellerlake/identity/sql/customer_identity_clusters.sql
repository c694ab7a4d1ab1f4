-- Every id that each id can reach through shared contact details.
-- uses: stg_customer
WITH RECURSIVE details AS (
    SELECT customer_id, email AS detail FROM stg_customer WHERE email LIKE '%@%'
    UNION
    SELECT customer_id, mobile FROM stg_customer WHERE mobile SIMILAR TO '0[0-9]{10}' AND mobile <> '00000000000'
),
reach (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM stg_customer WHERE customer_id IS NOT NULL
    UNION
    SELECT reach.customer_id, theirs.customer_id
    FROM reach
    JOIN details AS ours ON ours.customer_id = reach.other_id
    JOIN details AS theirs USING (detail)
)
SELECT customer_id, min(other_id) AS cluster_id, count(other_id) AS cluster_size FROM reach GROUP BY ALL
