SELECT delivery_id, nullif(id, '') AS docid,
       CASE WHEN line IS NULL THEN 'malformed'
            WHEN coalesce(id, '') = '' THEN 'no_id'
            WHEN delivery_id IN (SELECT delivery_id FROM current_articles) THEN 'current'
            ELSE 'superseded' END AS status
FROM deliveries LEFT JOIN fed_articles USING (delivery_id)
