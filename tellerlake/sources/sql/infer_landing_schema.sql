-- For every header field, the first type that fits all of the file's values.
-- uses: landing_fields
WITH cells AS (
    SELECT
        feed, file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INT AS position,
        unnest(fields) AS text
    FROM landing_fields
),
matched AS (
    SELECT
        feed, file_name, position, header.text AS column_name, nullif(body.text, '') AS value,
        body.text = '' AS is_empty
    FROM (FROM cells WHERE line_no = 1) AS header
    LEFT JOIN (FROM cells WHERE line_no > 1) AS body USING (feed, file_name, width, position)
)
SELECT
    feed, file_name, position, column_name,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN bool_and(value SIMILAR TO '[+-]?[0-9]+') AND count(try_cast(value AS INT)) = count(value) THEN 'int'
        WHEN bool_and(value SIMILAR TO '[+-]?[0-9]+') AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
        WHEN bool_and(value SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?') THEN 'double'
        WHEN count(*) FILTER (value[:10] = try_cast(value[:10] AS DATE)::TEXT) < count(value) THEN 'string'
        WHEN max(length(value)) = 10 THEN 'date'
        WHEN bool_and(value[11:] SIMILAR TO '( ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]+)?)?') THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (is_empty) AS empty_count
FROM matched
GROUP BY ALL
