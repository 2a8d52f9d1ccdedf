SELECT term, count(*) AS occurrences, count(DISTINCT key) AS df, any_value(n_docs) // count(*) AS max_uses,
       list_sort(list(DISTINCT token)) AS tokens
FROM (SELECT *, (SELECT count(*) FROM articles) AS n_docs FROM archive_words)
GROUP BY term HAVING max_uses < 10
