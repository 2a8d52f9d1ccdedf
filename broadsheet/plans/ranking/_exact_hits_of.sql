SELECT query, docid, title, sum(qtf * {{exact_dph}}) / n_terms AS score
FROM $postings JOIN $queries USING (term)
GROUP BY query, docid, title, n_terms HAVING score > 0
