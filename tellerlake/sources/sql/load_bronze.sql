-- The good and the bad lines of every landing file.
-- uses: landing_records
SELECT feed, file_name, count(*) FILTER (good) AS loaded_rows, count(*) FILTER (NOT good) AS rejected_rows
FROM (SELECT DISTINCT feed, file_name FROM landing_lines)
NATURAL LEFT JOIN landing_records
GROUP BY ALL
