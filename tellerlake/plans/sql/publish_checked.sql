-- Each run's key tests, and the latest run up to then that passed them.
-- uses: customer_files
WITH runs AS (
    SELECT extract_ts AS run_ts FROM customer_files UNION SELECT TIMESTAMP '2025-09-22 23:00'
),
verdicts AS (
    SELECT
        run_ts,
        (SELECT count(*) FROM customer_files WHERE extract_ts = run_ts) AS row_count,
        (SELECT count(*) FROM customer_files WHERE extract_ts = run_ts AND customer_id IS NULL) AS null_ids,
        (
            SELECT count(customer_id)
            FROM (SELECT customer_id FROM customer_files WHERE extract_ts = run_ts GROUP BY ALL HAVING count(*) > 1)
        ) AS repeated_ids
    FROM runs
),
assessed AS (
    SELECT *, null_ids + repeated_ids = 0 AS published FROM verdicts
)
SELECT assessed.*, live.run_ts AS live_run_ts, coalesce(live.row_count, 0) AS live_rows
FROM assessed
ASOF LEFT JOIN (FROM assessed WHERE published) AS live ON assessed.run_ts >= live.run_ts
