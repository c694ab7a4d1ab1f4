-- Every customer version, flagged if current.
-- uses: snp_customer
SELECT *, valid_to IS NULL AS is_current FROM snp_customer
