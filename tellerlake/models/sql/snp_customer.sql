-- A version starts at each run whose one agreed row differs from the customer's previous one.
-- uses: customer_files
WITH agreed AS (
    SELECT *, [first_name, last_name, email, mobile, gender, date_of_birth::TEXT, signup_date::TEXT] AS attributes
    FROM (SELECT DISTINCT * FROM customer_files WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id, extract_ts) = 1
),
changed AS (
    SELECT * FROM agreed
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY extract_ts)
)
SELECT
    * EXCLUDE (extract_ts, attributes),
    extract_ts AS valid_from,
    lead(extract_ts) OVER (PARTITION BY customer_id ORDER BY extract_ts) AS valid_to
FROM changed
