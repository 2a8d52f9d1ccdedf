WITH scored AS (
    SELECT query, docid, title, sum(
               qtf * ln(1 + (n_docs - df + 0.5) / (df + 0.5))
               * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / (total_terms / n_docs)))) AS score
    FROM archive_postings JOIN analyze_queries USING (term) GROUP BY query, docid, title
)
SELECT * FROM {{placed hits=scored}}
