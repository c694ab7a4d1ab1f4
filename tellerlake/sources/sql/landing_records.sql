-- Every data line, and whether it fits its feed's layout of ids, money, dates, times and text.
-- uses: landing_fields
WITH layouts (feed, kinds) AS (
    VALUES
        ('customer_raw', ['id', 'text', 'text', 'text', 'text', 'text', 'date', 'date']),
        ('product_enrollments', ['id', 'id', 'text', 'date', 'money']),
        ('transaction_history', ['id', 'id', 'id', 'money', 'money', 'time', 'text']),
        ('crm_interactions', ['id', 'id', 'text', 'date'])
)
SELECT
    feed, file_name, line_text,
    [nullif(field, '') FOR field IN fields] AS cells,
    len(fields) = len(kinds) AND list_bool_and([
        field = '' OR CASE kinds[place]
            WHEN 'id' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN 'money' THEN field SIMILAR TO '-?[0-9]{1,12}([.][0-9]{1,2})?'
            WHEN 'date' THEN field SIMILAR TO '[0-9-]{10}' AND field IS NOT DISTINCT FROM try_cast(field AS DATE)::TEXT
            WHEN 'time' THEN field SIMILAR TO '[0-9 :-]{19}([.][0-9]{1,6})?'
                AND field[:19] IS NOT DISTINCT FROM try_cast(field[:19] AS TIMESTAMP)::TEXT
            ELSE true
        END
        FOR field, place IN fields
    ]) AS good
FROM landing_fields
JOIN layouts USING (feed)
WHERE line_no > 1 AND trim(line_text, ' ') <> ''
