-- Each enrollment with all of its customer's contacts in the 30 days up to it.
WITH opened AS (
    SELECT product_id, customer_id, min(enrollment_date) AS enrollment_date
    FROM product_enrollments
    WHERE COLUMNS(['product_id', 'customer_id', 'enrollment_date']) IS NOT NULL
    GROUP BY ALL
),
contacts AS (
    SELECT customer_id, interaction_date AS day, lower(trim(interaction_type, ' ')) AS kind
    FROM crm_interactions
    WHERE kind IN ('call', 'chat', 'email')
)
SELECT
    opened.*, count(day) AS touches, max(day) AS last_touch_date,
    coalesce(first(kind ORDER BY day DESC, kind), 'none') AS channel
FROM opened
LEFT JOIN contacts ON contacts.customer_id = opened.customer_id AND day BETWEEN enrollment_date - 29 AND enrollment_date
GROUP BY ALL
