-- The typed good lines of the contact files.
-- uses: landing_records
SELECT
    file_name, try_cast(cells[1] AS BIGINT) AS interaction_id, try_cast(cells[2] AS BIGINT) AS customer_id,
    cells[3] AS interaction_type, try_cast(cells[4] AS DATE) AS interaction_date
FROM landing_records
WHERE feed = 'crm_interactions' AND good
