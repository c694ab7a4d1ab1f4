-- Each customer's contacts in the activity window.
-- uses: window_events
SELECT customer_id, count(*) AS interactions_90d, max(day) AS last_interaction_date
FROM window_events
WHERE is_contact
GROUP BY ALL
