-- Each feed row once for every required column that is null in it.
WITH records (feed, record_id, customer_id, record_date, missing) AS (
    SELECT 'customer_raw', customer_id, customer_id, signup_date, MAP {'customer_id': customer_id IS NULL}
    FROM customer_raw
    UNION ALL
    SELECT 'product_enrollments', product_id, customer_id, enrollment_date, MAP {
        'product_id': product_id IS NULL, 'customer_id': customer_id IS NULL, 'enrollment_date': enrollment_date IS NULL
    }
    FROM product_enrollments
    UNION ALL
    SELECT 'transaction_history', transaction_id, customer_id, transaction_date::DATE, MAP {
        'transaction_id': transaction_id IS NULL, 'customer_id': customer_id IS NULL,
        'product_id': product_id IS NULL, 'transaction_date': transaction_date IS NULL
    }
    FROM transaction_history
    UNION ALL
    SELECT 'crm_interactions', interaction_id, customer_id, interaction_date, MAP {
        'interaction_id': interaction_id IS NULL, 'customer_id': customer_id IS NULL,
        'interaction_date': interaction_date IS NULL
    }
    FROM crm_interactions
)
SELECT feed, entry.key AS column_name, record_id, customer_id, record_date
FROM (SELECT *, unnest(map_entries(missing)) AS entry FROM records)
WHERE entry.value
