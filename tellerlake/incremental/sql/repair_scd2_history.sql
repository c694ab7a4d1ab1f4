-- The inherited history without empty, rival and overlapping versions, and with equal neighbours combined.
WITH chosen AS (
    SELECT DISTINCT ON (customer_id, valid_from)
        *, [first_name, last_name, email, mobile, gender, date_of_birth::TEXT, signup_date::TEXT] AS attributes
    FROM legacy_customer_history
    WHERE valid_to IS NULL OR valid_to > valid_from
    ORDER BY
        valid_to DESC NULLS FIRST,
        first_name DESC, last_name DESC, email DESC, mobile DESC, gender DESC, date_of_birth DESC, signup_date DESC
),
clipped AS (
    SELECT * REPLACE (least(valid_to, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from)) AS valid_to)
    FROM chosen
),
marked AS (
    SELECT
        *,
        valid_from IS DISTINCT FROM lag(valid_to) OVER (
            PARTITION BY customer_id, attributes ORDER BY valid_from
        ) AS starts
    FROM clipped
)
SELECT
    customer_id, first_name, last_name, email, mobile, gender, date_of_birth, signup_date,
    min(valid_from) AS valid_from, arg_max_null(valid_to, valid_from) AS valid_to, count(*) AS source_versions
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY valid_from) AS series FROM marked)
GROUP BY customer_id, first_name, last_name, email, mobile, gender, date_of_birth, signup_date, series
