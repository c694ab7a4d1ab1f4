-- The contacts whose type has a character other than a space.
SELECT * FROM crm_interactions WHERE regexp_matches(interaction_type, '[^ ]')
