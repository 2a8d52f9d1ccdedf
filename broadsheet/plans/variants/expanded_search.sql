WITH parts AS (
    SELECT query, term, qtf / max(qtf) OVER (PARTITION BY query) AS part
    FROM analyze_queries WHERE query IN (SELECT query FROM feedback_terms)
    UNION ALL
    SELECT query, term, weight / max(weight) OVER (PARTITION BY query) FROM feedback_terms
), expanded AS MATERIALIZED (
    SELECT query, term, sum(part) AS qtf, sum(sum(part)) OVER (PARTITION BY query) AS n_terms
    FROM parts GROUP BY query, term
), scored AS {{exact_hits_of postings=archive_postings queries=expanded}}
SELECT * FROM {{walk hits=scored k=10 threshold=0.5}}
