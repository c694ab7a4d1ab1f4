-- Each attribute of each version against the version that it ended.
-- uses: snp_customer
WITH cells AS (
    FROM (SELECT * REPLACE (date_of_birth::TEXT AS date_of_birth, signup_date::TEXT AS signup_date) FROM snp_customer)
    UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (first_name, last_name, email, mobile, gender, date_of_birth, signup_date)
    )
)
SELECT
    later.customer_id, later.valid_from AS changed_at, later.attribute, earlier.value AS old_value,
    later.value AS new_value
FROM cells AS later
JOIN cells AS earlier USING (customer_id, attribute)
WHERE earlier.valid_to = later.valid_from AND earlier.value IS DISTINCT FROM later.value
