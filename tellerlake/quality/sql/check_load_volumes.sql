-- Each day's landed rows against the same weekday of the four weeks before.
WITH days AS (
    SELECT range::DATE AS load_date FROM range(DATE '2024-01-01', DATE '2025-09-23', INTERVAL 1 DAY)
),
loads (feed, load_date, row_count) AS (
    SELECT
        'transaction_history', load_date, (SELECT count(*) FROM transaction_history WHERE landed_at::DATE = load_date)
    FROM days
    UNION ALL
    SELECT 'crm_interactions', load_date, (SELECT count(*) FROM crm_interactions WHERE landed_at::DATE = load_date)
    FROM days
),
compared AS (
    SELECT this.*, median(earlier.row_count) AS usual_count
    FROM loads AS this
    LEFT JOIN loads AS earlier ON earlier.feed = this.feed AND this.load_date - earlier.load_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN row_count = 0 THEN 'missing'
    WHEN row_count < usual_count / 2 THEN 'low'
    WHEN row_count > usual_count * 2 THEN 'high'
    ELSE 'pass'
END AS grade
FROM compared
