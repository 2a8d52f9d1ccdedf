WITH valid AS (SELECT delivery_id AS id, title, contents FROM fed_articles f WHERE f.id <> '')
SELECT * FROM {{lead_texts articles=valid n=5}}
