SELECT query, docid, title, sum(qtf * {{compat_dph}}) / n_terms AS score
FROM $postings JOIN analyze_queries USING (term) JOIN batch_uses USING (term)
GROUP BY query, docid, title, n_terms HAVING score > 0
