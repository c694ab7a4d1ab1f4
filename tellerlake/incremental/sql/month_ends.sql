-- The reported month ends, each with its last second.
SELECT last_day(range) AS as_of, last_day(range) + TIME '23:59:59' AS instant
FROM range(DATE '2024-01-01', DATE '2025-09-01', INTERVAL 1 MONTH)
