-- Every contact that has a type.
-- uses: stg_crm_interactions
SELECT * EXCLUDE (customer_id, interaction_date)
FROM stg_crm_interactions
WHERE regexp_matches(interaction_type, '[^ ]')
