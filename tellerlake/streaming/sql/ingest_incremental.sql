-- The typed good lines of the transaction files.
-- uses: landing_records
SELECT
    file_name,
    try_cast(cells[1] AS BIGINT) AS transaction_id,
    try_cast(cells[2] AS BIGINT) AS customer_id,
    try_cast(cells[3] AS BIGINT) AS product_id,
    try_cast(cells[4] AS DOUBLE) AS transaction_amount,
    try_cast(cells[5] AS DOUBLE) AS closing_balance,
    try_cast(cells[6] AS TIMESTAMP) AS transaction_date,
    cells[7] AS status
FROM landing_records
WHERE feed = 'transaction_history' AND good
