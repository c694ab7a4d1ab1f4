-- Each customer row's key from name, email and birth date.
WITH keyed AS (
    SELECT customer_id, md5(array_to_string([
        coalesce(lower(trim(part, ' ')), '_dbt_utils_surrogate_key_null_')
        FOR part IN [first_name, last_name, email, date_of_birth::TEXT]
    ], '-')) AS unified_key
    FROM customer_raw
)
SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY unified_key) AS ids_sharing FROM keyed
