WITH candidates AS (
    SELECT query, term, occurrences / n_docs AS p, sum(tf) * log2((1 + p) / p) + log2(1 + p) AS weight
    FROM rank_documents_exact JOIN archive_postings USING (docid)
    WHERE rank <= 3 GROUP BY query, term, occurrences, n_docs
)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY round(weight, 9) DESC, term) AS INTEGER) AS term_rank,
       term, weight
FROM candidates QUALIFY term_rank <= 10
