-- Every contact with the customer version valid when its day began.
-- uses: stg_crm_interactions, dim_customer
SELECT
    interaction_pk, contact.customer_id, interaction_type, interaction_date,
    valid_from AS customer_valid_from, email, mobile, is_current
FROM stg_crm_interactions AS contact
LEFT JOIN dim_customer AS version
    ON version.customer_id = contact.customer_id
    AND valid_from <= interaction_date AND interaction_date < coalesce(valid_to, 'infinity')
