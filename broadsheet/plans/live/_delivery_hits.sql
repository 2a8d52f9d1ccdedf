-- Every valid delivery scored with the statistics of the archive.
WITH own_postings AS (
    SELECT docid, title, term, tf, dl, a.occurrences, a.n_docs, a.total_terms
    FROM {{postings texts=delivery_texts words=delivery_words}}
    JOIN (SELECT DISTINCT term, occurrences, n_docs, total_terms FROM archive_postings) a USING (term)
)
SELECT query, delivery_id, id AS docid, score, f.title
FROM {{exact_hits_of postings=own_postings queries=analyze_queries}} h JOIN fed_articles f ON delivery_id = h.docid
