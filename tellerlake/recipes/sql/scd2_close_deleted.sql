-- The inherited history, with an end for the open versions of absent customers.
SELECT * FROM legacy_customer_history SEMI JOIN customer_raw USING (customer_id)
UNION ALL
SELECT * REPLACE (coalesce(valid_to, TIMESTAMP '2025-09-22 23:00') AS valid_to)
FROM legacy_customer_history ANTI JOIN customer_raw USING (customer_id)
