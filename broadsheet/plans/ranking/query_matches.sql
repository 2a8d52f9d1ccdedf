SELECT query, docid, term, qtf, n_terms, tf, dl, occurrences * uses AS cf, n_docs, total_terms // n_docs AS avgdl
FROM archive_postings JOIN analyze_queries USING (term) JOIN batch_uses USING (term)
