-- Today's cleaned customer file.
-- uses: customer_files
SELECT * EXCLUDE (extract_ts) FROM customer_files WHERE extract_ts = TIMESTAMP '2025-09-22 23:00'
