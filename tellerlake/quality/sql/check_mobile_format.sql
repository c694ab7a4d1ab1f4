-- The numbers that start neither with 0 nor with the home country's code.
SELECT customer_id, raw.mobile AS raw_mobile, regexp_replace(raw.mobile, '[^0-9+]', '', 'g') AS mobile
FROM customer_raw AS raw
WHERE regexp_replace(raw.mobile, '[^0-9+]', '', 'g') NOT SIMILAR TO '((0|63|[+]63).*)?'
