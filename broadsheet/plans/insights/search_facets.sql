WITH facets AS (
    SELECT id AS docid, unnest(['source', 'type', 'author', 'section']) AS facet,
           unnest([source, type, author, [b.content FOR b IN contents IF b.type = 'kicker'][1]]) AS value
    FROM articles
)
SELECT query, facet, coalesce(value, '') AS facet_value, count(*) AS n_hits,
       arg_min(docid, place) AS best_docid, arg_min(score, place) AS best_score
FROM exact_hits JOIN facets USING (docid) GROUP BY query, facet, facet_value
