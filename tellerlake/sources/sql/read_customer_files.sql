-- The typed good lines of the customer files, and the text of the bad ones.
-- uses: landing_records
SELECT
    file_name, try_cast(cells[1] AS BIGINT) AS customer_id, cells[2] AS first_name, cells[3] AS last_name,
    cells[4] AS email, cells[5] AS mobile, cells[6] AS gender,
    try_cast(cells[7] AS DATE) AS date_of_birth, try_cast(cells[8] AS DATE) AS signup_date
FROM landing_records
WHERE feed = 'customer_raw' AND good
UNION ALL BY NAME
SELECT file_name, line_text AS bad_line FROM landing_records WHERE feed = 'customer_raw' AND NOT good
