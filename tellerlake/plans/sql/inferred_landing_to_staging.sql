-- Per feed and field, the type that fits all of its values, and what a cast to the declared type leaves of them.
-- uses: landing_fields
WITH headers AS (
    SELECT DISTINCT feed, len(fields) AS width, generate_subscripts(fields, 1) AS position, unnest(fields) AS column_name
    FROM landing_fields
    WHERE line_no = 1
),
cells AS (
    SELECT headers.feed, column_name, line_no, nullif(fields[position], '') AS value
    FROM headers
    LEFT JOIN landing_fields AS body ON body.feed = headers.feed AND line_no > 1 AND len(fields) = width
),
types AS (
    SELECT
        feed, column_name,
        CASE
            WHEN count(value) = 0 OR column_name = 'mobile' THEN 'string'
            WHEN bool_and(value SIMILAR TO '[+-]?[0-9]+') AND count(try_cast(value AS INT)) = count(value) THEN 'int'
            WHEN bool_and(value SIMILAR TO '[+-]?[0-9]+') AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(value SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?') THEN 'double'
            WHEN count(*) FILTER (value[:10] = try_cast(value[:10] AS DATE)::TEXT) < count(value) THEN 'string'
            WHEN max(length(value)) = 10 THEN 'date'
            WHEN bool_and(value[11:] SIMILAR TO '( ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]+)?)?') THEN 'timestamp'
            ELSE 'string'
        END AS bronze_type,
        CASE
            WHEN ends_with(column_name, '_id') THEN 'bigint'
            WHEN column_name IN ('limit', 'transaction_amount', 'closing_balance') THEN 'double'
            WHEN column_name = 'transaction_date' THEN 'timestamp'
            WHEN contains(column_name, 'date') THEN 'date'
            ELSE 'string'
        END AS staged_type
    FROM cells
    GROUP BY feed, column_name
),
staged AS (
    SELECT *, CASE
        WHEN staged_type = 'bigint' AND bronze_type = 'double'
            THEN if(try_cast(value AS DOUBLE) % 1 = 0, try_cast(try_cast(value AS DOUBLE) AS BIGINT)::TEXT, NULL)
        WHEN staged_type = 'bigint' AND (bronze_type IN ('int', 'bigint') OR value SIMILAR TO '-?[0-9]+')
            THEN try_cast(value AS BIGINT)::TEXT
        WHEN staged_type = 'double' AND (bronze_type <> 'string' OR value SIMILAR TO '-?[0-9]{1,12}([.][0-9]{1,2})?')
            THEN if(try_cast(value AS DOUBLE) = 0, '0', try_cast(value AS DOUBLE)::TEXT)
        WHEN staged_type = 'date' AND length(value) = 10 AND value = try_cast(value AS DATE)::TEXT THEN value
        WHEN staged_type = 'timestamp' AND (
            bronze_type IN ('date', 'timestamp')
            OR value SIMILAR TO '[0-9 :-]{19}([.][0-9]{1,6})?' AND value[:19] = try_cast(value[:19] AS TIMESTAMP)::TEXT
        ) THEN try_cast(value AS TIMESTAMP)::TEXT
        WHEN staged_type <> 'string' THEN NULL
        WHEN column_name = 'mobile'
            THEN nullif(regexp_replace(regexp_replace(value, '[^0-9+]', '', 'g'), '^[+]?63', '0'), '')
        WHEN column_name IN ('email', 'gender') THEN lower(trim(value, ' '))
        WHEN column_name = 'interaction_type' THEN lower(value)
        WHEN column_name = 'status' THEN value
        ELSE trim(value, ' ')
    END AS staged_value
    FROM cells
    JOIN types USING (feed, column_name)
)
SELECT
    feed, column_name, bronze_type, staged_type, count(line_no) AS row_count, count(line_no) - count(value) AS empty_count,
    count(value) FILTER (staged_value IS NULL AND staged_type <> 'string') AS failed_casts,
    count(DISTINCT staged_value) AS distinct_count
FROM staged
GROUP BY ALL
