-- Every contact, keyed by its id and its number among the rows with that id.
SELECT
    md5(
        coalesce(interaction_id::TEXT, '_dbt_utils_surrogate_key_null_') || '-' || row_number() OVER same_id
    ) AS interaction_pk,
    interaction_id,
    customer_id,
    lower(raw.interaction_type) AS interaction_type,
    interaction_date
FROM crm_interactions AS raw
WINDOW same_id AS (
    PARTITION BY interaction_id
    ORDER BY
        interaction_date NULLS FIRST,
        customer_id NULLS FIRST,
        upper(trim(raw.interaction_type, ' ')) NULLS FIRST,
        lower(raw.interaction_type)
)
