WITH fresh AS (SELECT * FROM delivery_hits WHERE delivery_id IN (SELECT delivery_id FROM current_articles))
SELECT * FROM {{walk hits=fresh k=10 threshold=0.5}}
