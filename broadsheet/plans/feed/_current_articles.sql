SELECT * FROM fed_articles WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, delivery_id DESC) = 1
