SELECT id AS docid, delivery_id, make_timestamp(epoch_us(sent_at)) AS sent_at, title, terms, dl
FROM current_articles JOIN {{term_lists texts=delivery_texts words=delivery_words}} ON key = delivery_id
