-- Volumes and failures per clock hour.
-- uses: keyed_transactions
SELECT
    date_trunc('hour', moment) AS hour_start,
    count(*) AS txn_count,
    count(*) FILTER (state = 'failed') AS failed_count,
    sum(if(state = 'failed', 0, greatest(amount, 0)))::DECIMAL(28, 2) AS credit_amount,
    sum(if(state = 'failed', 0, greatest(-amount, 0)))::DECIMAL(28, 2) AS debit_amount
FROM keyed_transactions
WHERE moment IS NOT NULL
GROUP BY ALL
