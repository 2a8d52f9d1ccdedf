WITH asked AS (
    SELECT query, max(n_terms) AS n_terms, count(*) FILTER (term NOT IN (SELECT term FROM archive_words)) AS n_unknown
    FROM analyze_queries GROUP BY query
), found AS (
    SELECT query, count(DISTINCT docid) AS n_matching, count(DISTINCT docid) FILTER (isinf(term_score)) AS n_vetoed
    FROM dph_term_scores GROUP BY query
), counted AS (
    SELECT query, coalesce(COLUMNS('^n_'), 0)
    FROM (SELECT key AS query FROM batch_texts)
    LEFT JOIN asked USING (query)
    LEFT JOIN found USING (query)
    LEFT JOIN (SELECT query, count(*) AS n_hits FROM compat_hits GROUP BY query) USING (query)
)
SELECT *, CASE WHEN n_terms = 0 THEN 'no_terms' WHEN n_matching = 0 THEN 'no_match'
               WHEN n_vetoed = n_matching THEN 'all_vetoed' WHEN n_hits = 0 THEN 'no_positive_score'
               ELSE 'ok' END AS status
FROM counted
