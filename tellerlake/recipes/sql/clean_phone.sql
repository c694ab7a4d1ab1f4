-- The digits and plus signs of every mobile number.
SELECT customer_id, mobile, nullif(array_to_string(regexp_extract_all(mobile, '[+0-9]'), ''), '') AS digits
FROM customer_raw
