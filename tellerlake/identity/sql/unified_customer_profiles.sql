-- Each feed pooled by the cluster of its customer id.
-- uses: customer_identity_clusters, stg_customer, activity_events, window_events
WITH identities AS (
    SELECT
        cluster_id, cluster_size, min(signup_date) AS first_signup_date,
        first(email ORDER BY signup_date DESC NULLS LAST, email) FILTER (email LIKE '%@%') AS email
    FROM customer_identity_clusters NATURAL JOIN stg_customer
    GROUP BY ALL
),
held AS (
    SELECT cluster_id, count(DISTINCT product_id) AS accounts
    FROM customer_identity_clusters NATURAL LEFT JOIN product_enrollments
    GROUP BY ALL
),
recent AS (
    SELECT
        cluster_id, count(amount) AS txn_count_90d, count(*) FILTER (is_contact) AS interactions_90d,
        count(day) > 0 AS is_active90
    FROM customer_identity_clusters NATURAL LEFT JOIN window_events
    GROUP BY ALL
),
ever AS (
    SELECT cluster_id, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS lifetime_value
    FROM customer_identity_clusters NATURAL LEFT JOIN activity_events
    GROUP BY ALL
)
SELECT * FROM identities NATURAL JOIN held NATURAL JOIN recent NATURAL JOIN ever
