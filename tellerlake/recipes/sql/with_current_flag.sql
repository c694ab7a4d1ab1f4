-- The inherited history, flagged where open.
SELECT *, valid_to IS NULL AS is_current FROM legacy_customer_history
