-- Every cleaned number with a leading home country code turned into 0.
-- uses: clean_phone
SELECT *, regexp_replace(digits, '^[+]?63', '0') AS local_form FROM clean_phone
