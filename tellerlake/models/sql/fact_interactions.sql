-- Every contact with its calendar key.
-- uses: stg_crm_interactions, dim_date
SELECT
    interaction_pk, interaction_id,
    (SELECT date_pk FROM dim_date WHERE date = interaction_date) AS interaction_date_pk,
    customer_id, interaction_type, 1 AS interaction_count
FROM stg_crm_interactions
