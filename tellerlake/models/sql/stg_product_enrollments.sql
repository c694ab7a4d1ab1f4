-- Today's keyed enrollment file.
-- uses: enrollment_files
SELECT * EXCLUDE (extract_ts) FROM enrollment_files WHERE extract_ts = TIMESTAMP '2025-09-22 23:00'
