-- The failures of five tests on the inherited history.
-- uses: check_scd2_overlap
WITH results (column_name, test, failures) AS (
    SELECT 'customer_id', 'not_null', count(*) FROM legacy_customer_history WHERE customer_id IS NULL
    UNION ALL
    SELECT 'customer_id', 'relationships', count(customer_id)
    FROM legacy_customer_history ANTI JOIN customer_raw USING (customer_id)
    UNION ALL
    SELECT 'customer_id', 'no_overlap', count(*) FROM check_scd2_overlap
    UNION ALL
    SELECT 'mobile', 'mobile_format', count(*) FROM legacy_customer_history WHERE mobile[1] <> '0'
    UNION ALL
    SELECT 'valid_to', 'ends_after_start', count(*) FROM legacy_customer_history WHERE valid_to <= valid_from
)
SELECT 'history' AS model, *, failures = 0 AS passed FROM results
