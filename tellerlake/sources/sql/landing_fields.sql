-- Every landing line with its unquoted fields.
SELECT *, [trim(field, '"') FOR field IN regexp_extract_all(line_text || '|', '("[^"]*"|[^|]*)[|]', 1)] AS fields
FROM landing_lines
