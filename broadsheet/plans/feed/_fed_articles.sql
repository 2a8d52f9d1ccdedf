SELECT delivery_id, sent_at,
       json_extract_string(line, '$.id') AS id,
       json_extract_string(line, '$.article_url') AS article_url,
       json_extract_string(line, '$.title') AS title,
       json_extract_string(line, '$.author') AS author,
       coalesce(TRY_CAST(json_extract_string(line, '$.published_date') AS BIGINT), 0) AS published_date,
       json_transform(json_extract(line, '$.contents'), '[{
           "content": "VARCHAR", "subtype": "VARCHAR", "type": "VARCHAR", "mime": "VARCHAR", "fullcaption": "VARCHAR",
           "imageURL": "VARCHAR", "imageHeight": "VARCHAR", "imageWidth": "VARCHAR", "blurb": "VARCHAR",
           "role": "VARCHAR", "name": "VARCHAR", "bio": "VARCHAR", "kicker": "VARCHAR"}]') AS contents,
       json_extract_string(line, '$.type') AS type,
       json_extract_string(line, '$.source') AS source
FROM deliveries WHERE line IS NOT NULL
