-- The cleaned customer file of every run up to today's.
WITH received AS (
    SELECT * FROM customer_extracts WHERE extract_ts < TIMESTAMP '2025-09-22 23:00'
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-09-22 23:00' AS extract_ts FROM customer_raw
)
SELECT * REPLACE (
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    lower(trim(email, ' ')) AS email,
    nullif(regexp_replace(regexp_replace(mobile, '[^0-9+]', '', 'g'), '^[+]?63', '0'), '') AS mobile,
    lower(trim(gender, ' ')) AS gender
)
FROM received
