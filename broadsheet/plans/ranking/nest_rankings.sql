WITH whole AS (
    SELECT id AS docid, CAST(json_merge_patch('{}', json_object(
               'id', id, 'article_url', article_url, 'title', title, 'author', author, 'published_date', published_date,
               'contents', CAST({{blocks_json contents=contents}} AS JSON), 'type', type, 'source', source
           )) AS VARCHAR) AS article
    FROM articles
)
SELECT query, terms AS query_terms, list(docid ORDER BY rank) AS docids, list(score ORDER BY rank) AS scores,
       list(article ORDER BY rank) AS articles_json
FROM rank_documents JOIN whole USING (docid) JOIN {{term_lists texts=batch_texts words=batch_words}} ON key = query
GROUP BY query, terms
