-- The interaction facts inside the calendar, with their days.
-- uses: fact_interactions
SELECT *, strptime(interaction_date_pk::TEXT, '%Y%m%d')::DATE AS event_date
FROM fact_interactions
WHERE interaction_date_pk IS NOT NULL
