SELECT id AS docid, article_url, title, author, published_date, {{blocks_json contents=contents}} AS contents_json,
       type, source
FROM articles WHERE id IN (SELECT docid FROM term_frequencies)
