-- The activity events of the 90 days ending on the business date.
-- uses: activity_events
SELECT * FROM activity_events WHERE day BETWEEN DATE '2025-06-25' AND DATE '2025-09-22'
