-- A spell starts on each active day that has none in the 90 days before it.
-- uses: activity_events
WITH days AS (
    SELECT DISTINCT customer_id, day FROM activity_events WHERE day <= DATE '2025-09-22'
),
spells AS (
    SELECT customer_id, rank() OVER (PARTITION BY customer_id ORDER BY day)::INT AS spell_no, day AS first_day
    FROM days AS this
    WHERE NOT EXISTS (FROM days WHERE customer_id = this.customer_id AND day BETWEEN this.day - 90 AND this.day - 1)
)
SELECT
    spells.*, max(day) AS last_day, count(*) AS activity_days,
    if(max(day) <= DATE '2025-06-24', max(day) + 90, NULL) AS lapse_date
FROM days
ASOF JOIN spells ON spells.customer_id = days.customer_id AND day >= first_day
GROUP BY ALL
