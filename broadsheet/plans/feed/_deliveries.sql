-- Each distinct delivery with its line as JSON, or null where the line is malformed.
SELECT delivery_id, sent_at,
       CASE WHEN json_type(line) = 'OBJECT'
             AND (coalesce(json_type(line, '$.published_date'), 'NULL') = 'NULL'
                  OR json_type(line, '$.published_date') IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract_string(line, '$.published_date') AS BIGINT) IS NOT NULL)
             AND coalesce(json_type(line, '$.contents'), 'NULL') IN ('NULL', 'ARRAY')
             AND list_has_all(['OBJECT', 'NULL'], json_type(line, '$.contents[*]'))
            THEN line END AS line
FROM (SELECT DISTINCT delivery_id, sent_at, if(json_valid(json_line), json_line, NULL) AS line FROM article_feed)
