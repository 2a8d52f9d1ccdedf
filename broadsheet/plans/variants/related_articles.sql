-- An article leads its own walk, which removes every hit whose title is near its own.
WITH distinctive AS (
    SELECT docid AS query, term, 1 AS qtf, count(*) OVER (PARTITION BY docid) AS n_terms
    FROM archive_postings WHERE df BETWEEN 2 AND 50
), scored AS (
    SELECT query, docid, title, score
    FROM {{exact_hits_of postings=archive_postings queries=distinctive}} WHERE docid <> query
    UNION ALL
    SELECT id, id, title, 1e6 FROM articles
)
SELECT w.query AS docid, w.rank - 1 AS rank, w.docid AS related_docid, score
FROM {{walk hits=scored k=6 threshold=0.5}} w WHERE w.rank > 1
