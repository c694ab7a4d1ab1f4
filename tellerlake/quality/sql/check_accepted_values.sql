-- The staged genders and interaction types outside their vocabularies.
-- uses: stg_customer, stg_crm_interactions
SELECT 'stg_customer' AS model, 'gender' AS column_name, gender AS bad_value, count(*) AS row_count
FROM stg_customer
WHERE gender NOT IN ('male', 'female')
GROUP BY gender
UNION ALL
SELECT 'stg_crm_interactions', 'interaction_type', interaction_type, count(*)
FROM stg_crm_interactions
WHERE interaction_type NOT IN ('call', 'email', 'chat')
GROUP BY interaction_type
