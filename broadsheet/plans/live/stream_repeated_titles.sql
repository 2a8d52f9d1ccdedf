WITH sent AS (
    SELECT delivery_id AS id, author, title, epoch_us(sent_at) * 0.001 AS millis FROM fed_articles f WHERE f.id <> ''
)
SELECT b.delivery_id, b.id AS docid, a.delivery_id AS earlier_delivery_id, a.id AS earlier_docid, distance
FROM {{close_pairs items=sent}}
JOIN fed_articles a ON a.delivery_id = earlier
JOIN fed_articles b ON b.delivery_id = later
WHERE a.id <> b.id
