-- The mart over the good landing lines, with no earlier files.
-- uses: read_customer_files, read_delimited, ingest_incremental, read_source
WITH customer_raw AS (SELECT * EXCLUDE (file_name, bad_line) FROM read_customer_files WHERE bad_line IS NULL),
product_enrollments AS (SELECT * EXCLUDE (file_name, bad_line) FROM read_delimited WHERE bad_line IS NULL),
transaction_history AS (SELECT *, NULL::TIMESTAMP AS landed_at FROM ingest_incremental),
crm_interactions AS (SELECT *, NULL::TIMESTAMP AS landed_at FROM read_source),
customer_extracts AS (SELECT *, NULL::TIMESTAMP AS extract_ts FROM customer_raw WHERE false),
enrollment_extracts AS (SELECT *, NULL::TIMESTAMP AS extract_ts FROM product_enrollments WHERE false)
SELECT * FROM (
    -- include: customer_360
)
