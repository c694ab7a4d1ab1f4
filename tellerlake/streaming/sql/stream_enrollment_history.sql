-- The enrollment history as it stood before today's file, when all archived extracts are older.
-- uses: snp_product_enrollments
SELECT * REPLACE (nullif(valid_to, TIMESTAMP '2025-09-22 23:00') AS valid_to)
FROM snp_product_enrollments
WHERE valid_from < TIMESTAMP '2025-09-22 23:00'
