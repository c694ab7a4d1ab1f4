-- Every contact, with the load that first sees it.
SELECT *, if(landed_at < TIMESTAMP '2025-07-01', 1, 2) AS load_no FROM crm_interactions
