-- Every contact of a known customer with their current number.
-- uses: dim_customer
SELECT crm_interactions.*, mobile FROM crm_interactions JOIN dim_customer USING (customer_id) WHERE is_current
