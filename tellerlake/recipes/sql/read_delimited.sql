-- The typed good lines of the enrollment files, and the text of the bad ones.
-- uses: landing_records
SELECT
    file_name, try_cast(cells[1] AS BIGINT) AS product_id, try_cast(cells[2] AS BIGINT) AS customer_id,
    cells[3] AS product_type, try_cast(cells[4] AS DATE) AS enrollment_date,
    try_cast(cells[5] AS DOUBLE) AS limit_amount
FROM landing_records
WHERE feed = 'product_enrollments' AND good
UNION ALL BY NAME
SELECT file_name, line_text AS bad_line FROM landing_records WHERE feed = 'product_enrollments' AND NOT good
