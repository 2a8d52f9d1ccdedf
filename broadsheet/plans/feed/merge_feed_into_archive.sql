SELECT id AS docid, article_url, title, author, published_date, {{blocks_json contents=contents}} AS contents_json,
       type, source, change, delivery_id
FROM merged_articles
