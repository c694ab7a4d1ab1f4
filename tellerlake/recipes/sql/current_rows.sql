-- The open inherited versions.
SELECT * FROM legacy_customer_history WHERE valid_to IS NULL
