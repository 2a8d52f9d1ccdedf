WITH complete AS (
    SELECT query, docid FROM archive_postings JOIN analyze_queries USING (term)
    GROUP BY query, docid, n_terms HAVING sum(qtf) = n_terms
), matching AS MATERIALIZED (
    SELECT h.* FROM exact_hits h JOIN complete USING (query, docid)
)
SELECT * FROM {{walk hits=matching k=10 threshold=0.5}}
