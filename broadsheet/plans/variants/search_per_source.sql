WITH sourced AS (
    SELECT id AS docid, coalesce(source, '') AS provider, count(*) OVER (PARTITION BY provider) AS n_docs,
           sum(dl) OVER (PARTITION BY provider) AS total_terms
    FROM articles JOIN document_terms ON docid = id
), own_postings AS (
    SELECT docid, title, term, tf, dl, sum(tf) OVER (PARTITION BY provider, term) AS occurrences,
           s.n_docs, s.total_terms
    FROM archive_postings JOIN sourced s USING (docid)
), scored AS (
    SELECT [provider, query] AS query, docid, score, title
    FROM {{compat_hits_of postings=own_postings}} JOIN sourced USING (docid)
)
SELECT w.query[1] AS source, w.query[2] AS query, rank, docid, score, title
FROM {{walk hits=scored k=10 threshold=0.5}} w
