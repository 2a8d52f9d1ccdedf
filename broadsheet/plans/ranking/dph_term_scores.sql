SELECT query, docid, term, {{compat_dph}} AS term_score, {{exact_dph}} AS exact_term_score
FROM archive_postings JOIN analyze_queries USING (term) JOIN batch_uses USING (term)
