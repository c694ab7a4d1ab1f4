-- A table read back holds what was written.
SELECT * FROM crm_interactions
