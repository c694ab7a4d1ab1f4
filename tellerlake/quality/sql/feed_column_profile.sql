-- Counts over the values of every feed column. Negative zero is the same amount as zero.
WITH described AS (
    SELECT 'customer_raw' AS feed, column_name, column_type FROM (DESCRIBE customer_raw)
    UNION ALL SELECT 'product_enrollments', column_name, column_type FROM (DESCRIBE product_enrollments)
    UNION ALL SELECT 'transaction_history', column_name, column_type FROM (DESCRIBE transaction_history)
    UNION ALL SELECT 'crm_interactions', column_name, column_type FROM (DESCRIBE crm_interactions)
),
records (feed, record) AS (
    SELECT 'customer_raw', to_json(customer_raw) FROM customer_raw
    UNION ALL SELECT 'product_enrollments', to_json(product_enrollments) FROM product_enrollments
    UNION ALL SELECT 'transaction_history', to_json(transaction_history) FROM transaction_history
    UNION ALL SELECT 'crm_interactions', to_json(crm_interactions) FROM crm_interactions
),
tallies AS (
    SELECT
        feed, column_name, column_type = 'VARCHAR' AS is_text,
        if(column_type = 'DOUBLE' AND (record ->> column_name) = '-0.0', '0.0', record ->> column_name) AS value,
        count(record) AS times
    FROM described NATURAL LEFT JOIN records
    GROUP BY ALL
)
SELECT
    feed, column_name,
    sum(times)::BIGINT AS row_count,
    coalesce(max(times) FILTER (value IS NULL), 0) AS null_count,
    count(value) AS distinct_count,
    coalesce(max(times) FILTER (value IS NOT NULL), 0) AS top_count,
    if(is_text, coalesce(sum(times) FILTER (value SIMILAR TO ' *'), 0), NULL)::BIGINT AS blank_count,
    if(is_text, max(length(value)), NULL)::INT AS max_length
FROM tallies
GROUP BY feed, column_name, is_text
