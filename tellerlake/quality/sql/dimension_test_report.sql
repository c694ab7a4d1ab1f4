-- The failures of each declared dimension test, counted over the models' values as text.
-- uses: dim_customer, dim_product, dim_interactions, dim_date, dim_time
WITH declared (model, test, columns) AS (
    VALUES
        ('dim_customer', 'not_null', ['customer_id', 'valid_from', 'is_current']),
        ('dim_customer', 'accepted_values', ['is_current']),
        ('dim_product', 'not_null', ['enrollment_pk', 'product_id', 'is_current']),
        ('dim_product', 'unique', ['enrollment_pk']),
        ('dim_product', 'accepted_values', ['is_current']),
        ('dim_interactions', 'not_null', ['interaction_pk', 'interaction_id', 'interaction_type']),
        ('dim_interactions', 'unique', ['interaction_pk']),
        ('dim_interactions', 'accepted_values', ['interaction_type']),
        ('dim_date', 'not_null', ['date_pk', 'date']),
        ('dim_date', 'unique', ['date_pk', 'date']),
        ('dim_time', 'not_null', ['time_pk', 'second_of_day']),
        ('dim_time', 'unique', ['time_pk', 'second_of_day'])
),
tests AS (
    SELECT model, unnest(columns) AS column_name, test FROM declared
),
records AS (
    SELECT 'dim_customer' AS model, to_json(dim_customer) AS record FROM dim_customer
    UNION ALL SELECT 'dim_product', to_json(dim_product) FROM dim_product
    UNION ALL SELECT 'dim_interactions', to_json(dim_interactions) FROM dim_interactions
    UNION ALL SELECT 'dim_date', to_json(dim_date) FROM dim_date
    UNION ALL SELECT 'dim_time', to_json(dim_time) FROM dim_time
),
tallies AS (
    SELECT tests.*, record ->> column_name AS value, count(record) AS times
    FROM tests NATURAL LEFT JOIN records
    GROUP BY ALL
)
SELECT model, column_name, test, coalesce(sum(CASE
    WHEN test = 'not_null' AND value IS NULL THEN times
    WHEN test = 'unique' AND value IS NOT NULL AND times > 1 THEN 1
    WHEN test = 'accepted_values' AND column_name = 'is_current' AND value NOT IN ('true', 'false') THEN 1
    WHEN test = 'accepted_values' AND column_name = 'interaction_type' AND value NOT IN ('call', 'email', 'chat') THEN 1
END), 0)::BIGINT AS failures, failures = 0 AS passed
FROM tallies
GROUP BY model, column_name, test
