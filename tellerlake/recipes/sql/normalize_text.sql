-- The spellings and rows of each folded status.
SELECT lower(trim(status, ' ')) AS folded_status, count(DISTINCT status) AS spellings, count(*) AS row_count
FROM transaction_history
GROUP BY ALL
