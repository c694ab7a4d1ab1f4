-- The contacts that another one follows within a week.
WITH touches AS (
    SELECT DISTINCT customer_id, interaction_date AS day,
        if(kind IN ('call', 'email', 'chat'), kind, 'other') AS channel
    FROM (SELECT *, lower(trim(interaction_type, ' ')) AS kind FROM crm_interactions)
    WHERE customer_id IS NOT NULL AND interaction_date <= DATE '2025-09-22'
),
followed AS (
    SELECT
        *,
        EXISTS (
            FROM touches WHERE customer_id = this.customer_id AND day BETWEEN this.day + 1 AND this.day + 7
        ) AS repeated
    FROM touches AS this
)
SELECT
    date_trunc('month', day)::DATE AS month_start, channel, count(*) AS contacts,
    count(*) FILTER (repeated) AS repeated_contacts, count(*) FILTER (repeated) / count(*) AS repeat_rate
FROM followed
GROUP BY ALL
